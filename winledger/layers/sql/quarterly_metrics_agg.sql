-- uses: deals_with_reps
-- Metrics per close quarter and office, rounded in whole-number arithmetic.
SELECT deal_close_quarter, regional_office, total_deals, won_deals, lost_deals,
    total_deals - won_deals - lost_deals AS open_deals,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct, total_revenue, total_deal_value,
    (sign(value_sum) * ((2 * abs(value_sum) + valued)
        // nullif(2 * valued, 0)))::DOUBLE AS avg_order_value,
    sign(day_sum) * ((20 * abs(day_sum) + timed)
        // nullif(2 * timed, 0)) / 10 AS avg_days_to_close_won,
    large_deals, medium_deals, small_deals
FROM (
    SELECT deal_close_quarter, regional_office,
        count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals, count(*) FILTER (is_lost) AS lost_deals,
        sum(CASE WHEN is_won THEN close_value ELSE 0 END)::BIGINT AS total_revenue,
        sum(close_value) FILTER (is_won) AS value_sum, count(close_value) FILTER (is_won) AS valued,
        sum(days_to_close) FILTER (is_won) AS day_sum, count(days_to_close) FILTER (is_won) AS timed,
        sum(close_value)::BIGINT AS total_deal_value,
        count(*) FILTER (close_value >= 30000) AS large_deals,
        count(*) FILTER (close_value BETWEEN 10000 AND 29999) AS medium_deals,
        count(*) FILTER (close_value BETWEEN 1 AND 9999) AS small_deals
    FROM deals_with_reps
    WHERE deal_close_quarter IS NOT NULL
    GROUP BY ALL
)
