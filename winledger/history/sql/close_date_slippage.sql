-- uses: stg_changes
-- Deals whose expected close date was pushed out.
WITH estimates AS (
    SELECT opportunity_id, change_no, expected_close_date AS estimate,
        lag(expected_close_date) OVER (PARTITION BY opportunity_id ORDER BY change_no) AS earlier
    FROM stg_changes
    WHERE is_open AND expected_close_date IS NOT NULL
), latest AS (
    SELECT opportunity_id, sales_agent, deal_stage
    FROM stg_changes
    WHERE NOT is_deleted
    QUALIFY change_no = max(change_no) OVER (PARTITION BY opportunity_id)
)
SELECT opportunity_id, sales_agent, deal_stage,
    count(*) FILTER (estimate > earlier) AS pushes, count(*) FILTER (estimate < earlier) AS pulls,
    count(*) FILTER (date_trunc('quarter', estimate) > date_trunc('quarter', earlier)) AS quarter_slips,
    arg_min(estimate, change_no) AS first_expected, arg_max(estimate, change_no) AS last_expected,
    (last_expected - first_expected)::BIGINT AS net_slip_days
FROM estimates JOIN latest USING (opportunity_id)
GROUP BY opportunity_id, sales_agent, deal_stage
HAVING pushes > 0
