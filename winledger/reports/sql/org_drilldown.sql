-- uses: deals_with_reps
-- Totals at each level of the organization.
SELECT org_level, CASE WHEN depth >= 1 THEN d.regional_office END AS regional_office,
    CASE WHEN depth >= 2 THEN d.manager END AS manager, CASE WHEN depth >= 3 THEN d.sales_agent END AS sales_agent,
    CASE WHEN all_time THEN 'all' ELSE coalesce(deal_close_quarter, 'undated') END AS period,
    count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals,
    coalesce(sum(close_value) FILTER (is_won), 0)::BIGINT AS won_revenue,
    count(DISTINCT nullif(lower(account), '')) AS accounts,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct
FROM deals_with_reps d,
    (VALUES ('company', 0), ('office', 1), ('manager', 2), ('rep', 3)) AS levels(org_level, depth),
    (VALUES (true), (false)) AS spans(all_time)
GROUP BY 1, 2, 3, 4, 5
