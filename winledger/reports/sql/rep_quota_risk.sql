-- uses: deals_with_reps, listed_reps
-- Attainment and status per rep and quarter.
WITH usable AS (
    SELECT lower(trim(sales_agent, ' ')) AS agent_key, trim(quotas.quota_quarter, ' ') AS label,
        CASE WHEN regexp_full_match(quota_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(quota_amount AS DECIMAL(38, 0)) AS BIGINT) END AS quota,
        CASE WHEN regexp_full_match(revised_on, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        AND revised_on NOT LIKE '%0000-%' THEN try_cast(revised_on AS DATE) END AS revised
    FROM quotas
    WHERE agent_key <> '' AND regexp_full_match(label, '[0-9]{4}-Q[1-4]') AND quota > 0
    QUALIFY row_number() OVER (PARTITION BY agent_key, label ORDER BY revised DESC NULLS LAST, quota DESC) = 1
), attained AS (
    SELECT agent_key, label, quota, coalesce(sum(close_value), 0)::BIGINT AS won_revenue,
        make_date(label[1:4]::INTEGER, label[7]::INTEGER * 3 - 2, 1) AS first_day,
        (first_day + INTERVAL 3 MONTH)::DATE AS next_first_day
    FROM usable
    LEFT JOIN deals_with_reps
        ON lower(sales_agent) = agent_key AND deal_close_quarter = label AND is_won AND close_date < DATE '2026-08-17'
    GROUP BY agent_key, label, quota
)
SELECT agent_key, label AS quota_quarter, manager, quota, won_revenue, won_revenue / quota AS attainment, CASE
    WHEN attainment >= 1 THEN 'met'
    WHEN next_first_day <= DATE '2026-08-17' THEN 'missed'
    WHEN attainment < greatest(DATE '2026-08-17' - first_day, 0) / (next_first_day - first_day) THEN 'at_risk'
    ELSE 'on_track' END AS status
FROM attained LEFT JOIN listed_reps USING (agent_key)
