-- uses: stage_stays, listed_reps
-- How often each manager's deals left each open stage for each other stage.
SELECT manager, stage, next_stage, count(*) AS moves
FROM stage_stays s LEFT JOIN listed_reps ON agent_key = lower(s.sales_agent)
WHERE stage IN ('prospecting', 'engaging', 'unknown') AND next_stage IS NOT NULL
GROUP BY ALL
