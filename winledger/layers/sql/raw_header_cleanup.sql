-- The header lines in each raw table, and the rows left without them.
SELECT *, rows_before - header_rows AS rows_after
FROM (
    SELECT 'opportunities' AS table_name, count(*) AS rows_before,
        count(*) FILTER (deal_stage = 'deal_stage') AS header_rows FROM opportunities
    UNION ALL
    SELECT 'accounts' AS table_name, count(*) AS rows_before,
        count(*) FILTER (account = 'account') AS header_rows FROM accounts
    UNION ALL
    SELECT 'products' AS table_name, count(*) AS rows_before,
        count(*) FILTER (product = 'product') AS header_rows FROM products
    UNION ALL
    SELECT 'sales_teams' AS table_name, count(*) AS rows_before,
        count(*) FILTER (sales_agent = 'sales_agent') AS header_rows FROM sales_teams
)
