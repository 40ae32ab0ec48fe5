-- uses: sales_fact
-- The average order value per sector.
SELECT sector, count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals,
    (sign(sum(won)) * ((2 * abs(sum(won)) + count(won))
        // nullif(2 * count(won), 0)))::DOUBLE AS avg_order_value
FROM (SELECT *, CASE WHEN is_won THEN close_value END AS won FROM sales_fact)
GROUP BY ALL
