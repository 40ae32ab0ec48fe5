-- uses: sales_fact
-- Deal value created per quarter.
SELECT year(engage_date) || '-Q' || quarter(engage_date) AS created_quarter, count(*) AS deals_created,
    count(*) - count(amount) AS unvalued_deals, sum(amount)::BIGINT AS created_value
FROM (SELECT engage_date, CASE WHEN is_won OR is_lost THEN close_value ELSE list_price END AS amount FROM sales_fact)
WHERE engage_date IS NOT NULL
GROUP BY ALL
