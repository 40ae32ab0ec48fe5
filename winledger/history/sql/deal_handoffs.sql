-- uses: last_changes, listed_reps
-- Deals with and without a change of rep, by the office in which they began.
WITH owners AS (
    SELECT opportunity_id, first_value(regional_office) OVER deal AS first_office,
        agent_key <> lag(agent_key) OVER deal AS is_handoff,
        regional_office IS DISTINCT FROM lag(regional_office) OVER deal AS is_other_office
    FROM stg_changes c JOIN listed_reps ON agent_key = nullif(lower(c.sales_agent), '')
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_no)
), passed AS (
    SELECT opportunity_id, first_office, count(*) FILTER (is_handoff) AS passes,
        count(*) FILTER (is_handoff AND is_other_office) AS moves
    FROM owners
    GROUP BY ALL
)
SELECT first_office AS regional_office, passes > 0 AS changed_rep, count(*) AS deals,
    sum(passes)::BIGINT AS handoffs, sum(moves)::BIGINT AS office_moves,
    count(*) FILTER (NOT is_open AND NOT is_deleted) AS closed_deals, count(*) FILTER (is_won) AS won_deals,
    (2000 * won_deals + closed_deals) // nullif(2 * closed_deals, 0) / 10 AS win_rate_pct
FROM passed JOIN last_changes USING (opportunity_id)
GROUP BY 1, 2
