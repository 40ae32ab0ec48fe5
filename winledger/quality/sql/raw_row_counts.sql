-- The rows of each export.
SELECT 'opportunities' AS table_name, count(*) AS row_count FROM opportunities
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'sales_teams' AS table_name, count(*) AS row_count FROM sales_teams
