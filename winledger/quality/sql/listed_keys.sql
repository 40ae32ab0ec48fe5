-- uses: stg_products, stg_accounts, stg_sales_teams
-- The match keys of each dimension, with their rows and variants.
SELECT 'products' AS dimension, lower(product) AS match_key, count(*) AS row_count,
    count(DISTINCT (series, sales_price)) AS variants
FROM stg_products GROUP BY ALL
UNION ALL
SELECT 'accounts' AS dimension, lower(account) AS match_key, count(*) AS row_count,
    count(DISTINCT (sector, year_established, revenue, employees, office_location, subsidiary_of)) AS variants
FROM stg_accounts GROUP BY ALL
UNION ALL
SELECT 'sales_teams' AS dimension, lower(sales_agent) AS match_key, count(*) AS row_count,
    count(DISTINCT (manager, regional_office)) AS variants
FROM stg_sales_teams GROUP BY ALL
