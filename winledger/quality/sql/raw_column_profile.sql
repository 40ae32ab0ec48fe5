-- A profile of every raw column.
WITH every_column(table_name, column_name) AS (
    SELECT 'opportunities', unnest(['opportunity_id', 'sales_agent', 'product', 'account', 'deal_stage',
        'engage_date', 'close_date', 'close_value'])
    UNION ALL
    SELECT 'accounts', unnest(['account', 'sector', 'year_established', 'revenue', 'employees',
        'office_location', 'subsidiary_of'])
    UNION ALL
    SELECT 'products', unnest(['product', 'series', 'sales_price'])
    UNION ALL
    SELECT 'sales_teams', unnest(['sales_agent', 'manager', 'regional_office'])
), cells AS (
    SELECT 'opportunities' AS table_name, *
    FROM opportunities UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts' AS table_name, *
    FROM accounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_teams' AS table_name, *
    FROM sales_teams UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_values,
    coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_values,
    max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM every_column
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
