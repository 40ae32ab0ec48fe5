-- uses: deals_with_reps
-- Results per office and manager, with money as text.
SELECT regional_office, manager, total_deals, won_deals,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct,
    CASE WHEN all_value < 0 THEN '-$' ELSE '$' END || format('{:,}', abs(all_value)::BIGINT) AS total_revenue,
    CASE WHEN mean_value < 0 THEN '-$' ELSE '$' END || format('{:,}', abs(mean_value)::BIGINT) AS avg_won_deal_value,
    sign(day_sum) * ((20 * abs(day_sum) + timed)
        // nullif(2 * timed, 0)) / 10 AS avg_days_to_close
FROM (
    SELECT regional_office, manager, count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals,
        sum(close_value) AS all_value,
        sum(close_value) FILTER (is_won) AS value_sum, count(close_value) FILTER (is_won) AS valued,
        sum(days_to_close) FILTER (is_won) AS day_sum, count(days_to_close) FILTER (is_won) AS timed,
        sign(value_sum) * ((2 * abs(value_sum) + valued) // nullif(2 * valued, 0)) AS mean_value
    FROM deals_with_reps
    GROUP BY regional_office, manager
)
