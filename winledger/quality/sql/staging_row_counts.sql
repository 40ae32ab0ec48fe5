-- uses: stg_opportunities, stg_accounts, stg_products, stg_sales_teams
-- The rows of each staging table.
SELECT 'stg_opportunities' AS table_name, count(*) AS row_count FROM stg_opportunities
UNION ALL
SELECT 'stg_accounts' AS table_name, count(*) AS row_count FROM stg_accounts
UNION ALL
SELECT 'stg_products' AS table_name, count(*) AS row_count FROM stg_products
UNION ALL
SELECT 'stg_sales_teams' AS table_name, count(*) AS row_count FROM stg_sales_teams
