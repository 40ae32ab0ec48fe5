-- uses: stg_opportunities
-- The three match keys that each deal names.
SELECT 'products' AS dimension, lower(product) AS match_key, is_won, close_value FROM stg_opportunities
UNION ALL
SELECT 'accounts' AS dimension, lower(account) AS match_key, is_won, close_value FROM stg_opportunities
UNION ALL
SELECT 'sales_teams' AS dimension, lower(sales_agent) AS match_key, is_won, close_value FROM stg_opportunities
