-- uses: stg_products
-- The one row that stands for each match key.
SELECT lower(product) AS product_key, *
FROM stg_products
QUALIFY row_number() OVER (
    PARTITION BY lower(product)
    ORDER BY product NULLS LAST, series NULLS LAST, sales_price NULLS LAST
) = 1
