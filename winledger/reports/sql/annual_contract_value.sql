-- uses: booking_cents
-- Each booking's amount per contract year.
SELECT booking_id, opportunity_id, amount::DOUBLE AS amount, contract_months::BIGINT AS contract_months,
    acv_cents / 100 AS acv
FROM booking_cents
