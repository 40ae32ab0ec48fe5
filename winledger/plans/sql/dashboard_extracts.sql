-- uses: sales_fact, quarterly_metrics_agg, rep_performance_agg
-- What each office's extract of each table must hold.
WITH exported AS (
    SELECT 'sales_fact' AS table_name, regional_office, if(is_won, close_value, 0) AS revenue, to_json(t) AS record
    FROM (SELECT * REPLACE (epoch(engage_date) AS engage_date, epoch(close_date) AS close_date) FROM sales_fact) t
    UNION ALL SELECT 'quarterly_metrics_agg', regional_office, total_revenue, to_json(t) FROM quarterly_metrics_agg t
    UNION ALL SELECT 'rep_performance_agg', regional_office, total_revenue, to_json(t) FROM rep_performance_agg t
), cells AS (
    SELECT *, json_type(record, '$.*') AS kinds,
        list_where(json_extract_string(record, '$.*'), [kind = 'VARCHAR' FOR kind IN kinds]) AS texts
    FROM exported
)
SELECT table_name, regional_office, count(*) AS row_count,
    sum(len([kind FOR kind IN kinds IF kind = 'NULL']))::BIGINT AS null_values,
    sum(len([cell FOR cell IN texts IF cell = '']))::BIGINT AS blank_values,
    coalesce(sum(list_sum([length(cell) FOR cell IN texts])), 0)::BIGINT AS text_length,
    coalesce(sum(revenue), 0)::BIGINT AS won_revenue
FROM cells
GROUP BY ALL
