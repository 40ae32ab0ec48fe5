-- How each date and number column fares in parsing.
WITH cells(table_name, column_name, value, parses) AS (
    SELECT 'opportunities', 'engage_date', engage_date,
        CASE WHEN regexp_full_match(engage_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        AND engage_date NOT LIKE '%0000-%' THEN try_cast(engage_date AS DATE) END IS NOT NULL
    FROM opportunities WHERE opportunity_id <> 'opportunity_id'
    UNION ALL
    SELECT 'opportunities', 'close_date', close_date,
        CASE WHEN regexp_full_match(close_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        AND close_date NOT LIKE '%0000-%' THEN try_cast(close_date AS DATE) END IS NOT NULL
    FROM opportunities WHERE opportunity_id <> 'opportunity_id'
    UNION ALL
    SELECT 'opportunities', 'close_value', close_value,
        CASE WHEN regexp_full_match(close_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(close_value AS DECIMAL(38, 0)) AS BIGINT) END IS NOT NULL
    FROM opportunities WHERE opportunity_id <> 'opportunity_id'
    UNION ALL
    SELECT 'accounts', 'year_established', year_established,
        CASE WHEN regexp_full_match(year_established, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(year_established AS DECIMAL(38, 0)) AS BIGINT) END IS NOT NULL
    FROM accounts WHERE account <> 'account'
    UNION ALL
    SELECT 'accounts', 'employees', employees,
        CASE WHEN regexp_full_match(employees, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(employees AS DECIMAL(38, 0)) AS BIGINT) END IS NOT NULL
    FROM accounts WHERE account <> 'account'
    UNION ALL
    SELECT 'products', 'sales_price', sales_price,
        CASE WHEN regexp_full_match(sales_price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(sales_price AS DECIMAL(38, 0)) AS BIGINT) END IS NOT NULL
    FROM products WHERE product <> 'product'
), every_column(table_name, column_name) AS (
    VALUES ('opportunities', 'engage_date'), ('opportunities', 'close_date'), ('opportunities', 'close_value'),
        ('accounts', 'year_established'), ('accounts', 'employees'), ('products', 'sales_price')
), counted AS (
    SELECT *, NOT parses AND trim(value, ' ') <> '' AS fails, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_values,
    coalesce(sum(n) FILTER (parses), 0)::BIGINT AS parsed_values,
    coalesce(sum(n) FILTER (fails), 0)::BIGINT AS failed_values,
    first(value ORDER BY n DESC, value) FILTER (fails) AS top_failed_value
FROM every_column LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
