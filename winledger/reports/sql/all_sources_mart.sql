-- uses: deals_with_reps, rep_quota_risk, forecast_vs_actual, bookings_reconciliation, booking_cents
-- Quota, forecast, CRM revenue and bookings per manager and quarter.
WITH owners AS (
    SELECT opportunity_id, min(nullif(lower(manager), '')) AS manager_key FROM deals_with_reps GROUP BY ALL
), money AS (
    SELECT opportunity_id, nullif(lower(manager), '') AS manager_key, close_date AS day, close_value AS won, 0 AS booked
    FROM deals_with_reps
    WHERE is_won AND close_date IS NOT NULL
    UNION ALL
    SELECT opportunity_id, manager_key, make_timestamp(epoch_us(booked_at))::DATE, 0, amount
    FROM booking_cents LEFT JOIN owners USING (opportunity_id)
), stacked AS (
    SELECT manager_key, year(day) || '-Q' || quarter(day) AS report_quarter, won, booked, booked - won AS gap, status
    FROM money m JOIN bookings_reconciliation r ON m.opportunity_id IS NOT DISTINCT FROM r.opportunity_id
    UNION ALL BY NAME
    SELECT nullif(lower(manager), '') AS manager_key, quota_quarter AS report_quarter, quota FROM rep_quota_risk
    UNION ALL BY NAME
    SELECT manager_key, forecast_quarter AS report_quarter, last_forecast FROM forecast_vs_actual
)
SELECT manager_key, report_quarter, sum(quota)::BIGINT AS quota, max(last_forecast) AS last_forecast,
    coalesce(sum(won), 0)::BIGINT AS crm_revenue, coalesce(sum(booked), 0)::DOUBLE AS booked_amount,
    coalesce(sum(gap) FILTER (status = 'matched'), 0)::DOUBLE AS matched_gap,
    coalesce(sum(gap) FILTER (status = 'amount_differs'), 0)::DOUBLE AS differing_gap,
    coalesce(sum(gap) FILTER (status = 'not_booked'), 0)::DOUBLE AS unbooked_gap,
    coalesce(sum(gap) FILTER (status NOT IN ('matched', 'amount_differs', 'not_booked')), 0)::DOUBLE AS unwon_gap
FROM stacked
GROUP BY ALL
