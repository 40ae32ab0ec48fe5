-- uses: stg_opportunities, stg_accounts, stg_products, stg_sales_teams
-- Nulls and empty texts per staged column.
SELECT table_name, column_name, counts[1] AS row_count, counts[2] AS null_count, counts[3] AS blank_count
FROM (
    SELECT 'stg_opportunities' AS table_name, * FROM (
        SELECT [count(*), count(*) - count(COLUMNS(*)), count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)]
        FROM stg_opportunities
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_accounts' AS table_name, * FROM (
        SELECT [count(*), count(*) - count(COLUMNS(*)), count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)]
        FROM stg_accounts
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_products' AS table_name, * FROM (
        SELECT [count(*), count(*) - count(COLUMNS(*)), count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)]
        FROM stg_products
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_sales_teams' AS table_name, * FROM (
        SELECT [count(*), count(*) - count(COLUMNS(*)), count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)]
        FROM stg_sales_teams
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
