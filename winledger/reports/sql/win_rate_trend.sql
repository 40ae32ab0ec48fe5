-- uses: stg_opportunities
-- The company's win rate per complete quarter.
SELECT year(close_date) || '-Q' || quarter(close_date) AS deal_close_quarter,
    count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct
FROM stg_opportunities
WHERE deal_close_quarter <> '2023-Q4'
GROUP BY deal_close_quarter
