-- uses: deals_with_reps
-- First and last calls against won revenue.
WITH called AS (
    SELECT lower(trim(manager, ' ')) AS manager_key, forecast_quarter, count(*) AS calls,
        first(forecast_amount ORDER BY submitted_at, call_id) AS first_forecast,
        last(forecast_amount ORDER BY submitted_at, call_id) AS last_forecast
    FROM (SELECT *, make_timestamp(epoch_us(submitted_at)) AS sent FROM forecast_calls)
    WHERE forecast_amount IS NOT NULL AND manager_key <> '' AND regexp_full_match(forecast_quarter, '[0-9]{4}-Q[1-4]')
        AND year(sent) || '-Q' || quarter(sent) <= forecast_quarter
    GROUP BY ALL
)
SELECT called.*, coalesce(sum(close_value), 0)::BIGINT AS actual_revenue,
    100 * (first_forecast - actual_revenue) / nullif(actual_revenue, 0) AS first_error_pct,
    100 * (last_forecast - actual_revenue) / nullif(actual_revenue, 0) AS last_error_pct
FROM called
LEFT JOIN deals_with_reps ON is_won AND lower(manager) = manager_key AND deal_close_quarter = forecast_quarter
GROUP BY manager_key, forecast_quarter, calls, first_forecast, last_forecast
