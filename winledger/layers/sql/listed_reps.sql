-- uses: stg_sales_teams
-- The one row that stands for each match key.
SELECT lower(sales_agent) AS agent_key, *
FROM stg_sales_teams
QUALIFY row_number() OVER (
    PARTITION BY lower(sales_agent)
    ORDER BY sales_agent NULLS LAST, manager NULLS LAST, regional_office NULLS LAST
) = 1
