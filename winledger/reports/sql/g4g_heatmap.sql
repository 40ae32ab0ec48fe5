-- uses: deals_with_reps
-- Each rep's status per quarter, each quarter joined to the rep's earlier ones.
WITH cells AS (
    SELECT sales_agent, deal_close_quarter, manager, year(close_date) * 4 + quarter(close_date) AS q,
        count(*) AS total_deals, (2000 * count(*) FILTER (is_won) + count(*)) // (2 * count(*)) AS tenths
    FROM deals_with_reps
    WHERE close_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, CASE
        WHEN tenths >= round((quantile_cont(tenths::DOUBLE, 0.75) OVER (PARTITION BY q))::DECIMAL(18, 2)) THEN 'Green'
        WHEN tenths >= round((quantile_cont(tenths::DOUBLE, 0.5) OVER (PARTITION BY q))::DECIMAL(18, 2)) THEN 'Yellow'
        ELSE 'Red' END AS g4g_status
    FROM cells
), runs AS (
    SELECT *, q - row_number() OVER (PARTITION BY sales_agent, g4g_status ORDER BY q) AS run FROM rated
)
SELECT r.sales_agent, r.deal_close_quarter, r.manager, r.total_deals, r.tenths / 10 AS win_rate_pct, r.g4g_status,
    earlier.g4g_status AS previous_status,
    CASE WHEN r.g4g_status = 'Red'
        THEN row_number() OVER (PARTITION BY r.sales_agent, r.g4g_status, run ORDER BY r.q) ELSE 0 END AS red_streak
FROM runs r
LEFT JOIN rated earlier ON earlier.sales_agent IS NOT DISTINCT FROM r.sales_agent AND earlier.q = r.q - 1
