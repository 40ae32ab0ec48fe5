-- uses: stg_changes, listed_products
-- Changes with their list price and the time of the deal's next change.
SELECT c.*, sales_price AS list_price,
    lead(changed_utc, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY opportunity_id ORDER BY change_no) AS next_utc
FROM stg_changes c LEFT JOIN listed_products ON product_key = lower(c.product)
