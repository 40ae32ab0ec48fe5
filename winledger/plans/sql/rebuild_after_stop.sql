-- uses: sales_fact, quarterly_metrics_agg, rep_performance_agg
-- The derived tables after a rebuild that stopped once, behind staging.
SELECT table_name, row_count, built_in_attempt::BIGINT AS built_in_attempt, won_revenue::BIGINT AS won_revenue
FROM (
    SELECT 'stg_opportunities', count(*), 1, coalesce(sum(close_value) FILTER (is_won), 0) FROM stg_opportunities
    UNION ALL SELECT 'stg_accounts', count(*), 1, NULL FROM stg_accounts
    UNION ALL SELECT 'stg_products', count(*), 1, NULL FROM stg_products
    UNION ALL SELECT 'stg_sales_teams', count(*), 1, NULL FROM stg_sales_teams
    UNION ALL SELECT 'sales_fact', count(*), 2, coalesce(sum(close_value) FILTER (is_won), 0) FROM sales_fact
    UNION ALL SELECT 'quarterly_metrics_agg', count(*), 2, coalesce(sum(total_revenue), 0) FROM quarterly_metrics_agg
    UNION ALL SELECT 'rep_performance_agg', count(*), 2, coalesce(sum(total_revenue), 0) FROM rep_performance_agg
) AS built(table_name, row_count, built_in_attempt, won_revenue)
