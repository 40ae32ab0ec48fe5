-- uses: rep_quota_risk, sales_fact
-- Open value against the quota still to be won.
WITH held AS (
    SELECT lower(sales_agent) AS agent_key, sum(list_price) AS held_value
    FROM sales_fact
    WHERE NOT is_won AND NOT is_lost
    GROUP BY ALL
)
SELECT regional_office, count(*) AS reps, count(*) FILTER (status = 'at_risk') AS reps_at_risk,
    sum(r.quota)::BIGINT AS quota, sum(r.won_revenue)::BIGINT AS won_revenue,
    greatest(sum(r.quota) - sum(r.won_revenue), 0)::BIGINT AS gap,
    coalesce(sum(held_value), 0)::BIGINT AS open_value, open_value / nullif(gap, 0) AS coverage
FROM rep_quota_risk r LEFT JOIN listed_reps USING (agent_key) LEFT JOIN held USING (agent_key)
WHERE quota_quarter = '2026-Q3'
GROUP BY regional_office
