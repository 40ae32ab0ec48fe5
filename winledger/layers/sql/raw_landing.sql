-- The rows of each export that fit the raw layer's limits, and those that do not.
SELECT table_name, source_rows, source_rows - rejected_rows AS landed_rows, rejected_rows
FROM (
    SELECT 'opportunities' AS table_name, count(*) AS source_rows, count(*) FILTER (
        length(opportunity_id) > 50 OR length(sales_agent) > 100 OR length(product) > 100 OR
        length(account) > 100 OR length(deal_stage) > 50 OR length(engage_date) > 20 OR
        length(close_date) > 20 OR length(close_value) > 20
    ) AS rejected_rows FROM opportunities
    UNION ALL
    SELECT 'accounts' AS table_name, count(*) AS source_rows, count(*) FILTER (
        length(account) > 100 OR length(sector) > 100 OR length(year_established) > 10 OR
        length(revenue) > 50 OR length(employees) > 20 OR length(office_location) > 100 OR
        length(subsidiary_of) > 100
    ) AS rejected_rows FROM accounts
    UNION ALL
    SELECT 'products' AS table_name, count(*) AS source_rows, count(*) FILTER (
        length(product) > 100 OR length(series) > 100 OR length(sales_price) > 20
    ) AS rejected_rows FROM products
    UNION ALL
    SELECT 'sales_teams' AS table_name, count(*) AS source_rows, count(*) FILTER (
        length(sales_agent) > 100 OR length(manager) > 100 OR length(regional_office) > 100
    ) AS rejected_rows FROM sales_teams
)
