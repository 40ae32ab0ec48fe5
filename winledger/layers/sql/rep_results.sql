-- uses: sales_fact
-- Each rep's own figures, rounded in whole-number arithmetic.
SELECT sales_agent, manager, regional_office, total_deals, won_deals, lost_deals,
    total_deals - won_deals - lost_deals AS open_deals,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct, total_revenue,
    (sign(value_sum) * ((2 * abs(value_sum) + valued)
        // nullif(2 * valued, 0)))::DOUBLE AS avg_order_value,
    sign(day_sum) * ((20 * abs(day_sum) + timed)
        // nullif(2 * timed, 0)) / 10 AS avg_days_to_close,
    open_value
FROM (
    SELECT sales_agent, manager, regional_office,
        count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals, count(*) FILTER (is_lost) AS lost_deals,
        sum(CASE WHEN is_won THEN close_value ELSE 0 END)::BIGINT AS total_revenue,
        sum(close_value) FILTER (is_won) AS value_sum, count(close_value) FILTER (is_won) AS valued,
        sum(days_to_close) FILTER (is_won) AS day_sum, count(days_to_close) FILTER (is_won) AS timed,
        sum(CASE WHEN is_won OR is_lost THEN 0 ELSE list_price END)::BIGINT AS open_value
    FROM sales_fact
    GROUP BY ALL
)
