-- Cleaned and typed products.
SELECT trim(product, ' ') AS product, trim(series, ' ') AS series,
    CASE WHEN regexp_full_match(sales_price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(sales_price AS DECIMAL(38, 0)) AS BIGINT) END AS sales_price
FROM products
WHERE products.product <> 'product'
