-- uses: stg_opportunities, booking_cents
-- Won deals against bookings.
WITH crm AS (
    SELECT opportunity_id, count(*) FILTER (is_won) AS wins, sum(close_value) FILTER (is_won) AS won
    FROM stg_opportunities
    GROUP BY ALL
), billing AS (
    SELECT opportunity_id, count(*) AS signed, sum(amount) AS booked FROM booking_cents GROUP BY ALL
)
SELECT opportunity_id, coalesce(wins, 0) AS won_rows, coalesce(won, 0)::BIGINT AS crm_value,
    coalesce(signed, 0) AS booking_count, coalesce(booked, 0)::DOUBLE AS booked_amount,
    (coalesce(booked, 0) - crm_value)::DOUBLE AS difference,
    CASE WHEN signed IS NULL THEN 'not_booked' WHEN wins IS NULL THEN 'not_in_crm' WHEN wins = 0 THEN 'not_won'
        WHEN abs(difference) < 1 THEN 'matched' ELSE 'amount_differs' END AS status
FROM crm FULL JOIN billing USING (opportunity_id)
WHERE wins > 0 OR signed > 0
