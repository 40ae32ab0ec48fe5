-- uses: stage_stays
-- Moves between stages.
SELECT stage AS from_stage, coalesce(next_stage, 'none') AS to_stage, count(*) AS stays,
    count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share,
    avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM stage_stays
GROUP BY stage, next_stage
