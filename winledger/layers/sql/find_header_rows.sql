-- The header lines that were loaded as data.
SELECT table_name, array_to_string([coalesce(field, '') FOR field IN fields], ',') AS header_line,
    count(*) AS row_count
FROM (
    SELECT 'opportunities' AS table_name, [*COLUMNS(*)] AS fields FROM opportunities WHERE deal_stage = 'deal_stage'
    UNION ALL
    SELECT 'accounts' AS table_name, [*COLUMNS(*)] AS fields FROM accounts WHERE account = 'account'
    UNION ALL
    SELECT 'products' AS table_name, [*COLUMNS(*)] AS fields FROM products WHERE product = 'product'
    UNION ALL
    SELECT 'sales_teams' AS table_name, [*COLUMNS(*)] AS fields FROM sales_teams WHERE sales_agent = 'sales_agent'
)
GROUP BY ALL
