-- uses: sales_fact, quarterly_metrics_agg, rep_performance_agg
-- Rows before and after each step between the layers.
SELECT source, target, source_rows, target_rows, target_rows - source_rows AS difference, expected_drops,
    target_rows - source_rows + expected_drops = 0 AS balanced
FROM (
    SELECT 'opportunities', 'stg_opportunities', count(*), (SELECT count(*) FROM stg_opportunities),
        count(*) FILTER (opportunity_id IS NULL OR opportunity_id = 'opportunity_id') FROM opportunities
    UNION ALL
    SELECT 'accounts', 'stg_accounts', count(*), (SELECT count(*) FROM stg_accounts),
        count(*) FILTER (account IS NULL OR account = 'account') FROM accounts
    UNION ALL
    SELECT 'products', 'stg_products', count(*), (SELECT count(*) FROM stg_products),
        count(*) FILTER (product IS NULL OR product = 'product') FROM products
    UNION ALL
    SELECT 'sales_teams', 'stg_sales_teams', count(*), (SELECT count(*) FROM stg_sales_teams),
        count(*) FILTER (sales_agent IS NULL OR sales_agent = 'sales_agent') FROM sales_teams
    UNION ALL
    SELECT 'stg_opportunities', 'sales_fact', count(*), (SELECT count(*) FROM sales_fact), 0 FROM stg_opportunities
    UNION ALL
    SELECT 'sales_fact', 'quarterly_metrics_agg', count(*),
        (SELECT coalesce(sum(total_deals), 0)::BIGINT FROM quarterly_metrics_agg),
        count(*) FILTER (close_date IS NULL) FROM sales_fact
    UNION ALL
    SELECT 'sales_fact', 'rep_performance_agg', count(*),
        (SELECT coalesce(sum(total_deals), 0)::BIGINT FROM rep_performance_agg), 0 FROM sales_fact
) AS steps(source, target, source_rows, target_rows, expected_drops)
