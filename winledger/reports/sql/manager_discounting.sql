-- uses: sales_fact
-- The prices that each team achieves.
SELECT regional_office, manager, count(*) AS won_deals, avg(close_value) AS avg_deal_value,
    avg(list_price) AS avg_list_price, avg((close_value < list_price)::INTEGER) AS below_list_share,
    median(employees::DOUBLE) AS median_employees, sum(close_value) / sum(typical) AS value_index
FROM (
    SELECT *, avg(close_value) OVER (PARTITION BY lower(product)) AS typical
    FROM sales_fact
    WHERE is_won AND close_value > 0 AND list_price > 0
)
GROUP BY ALL
