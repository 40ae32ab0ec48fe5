-- Each booking once, with its annual value in whole cents.
SELECT DISTINCT *, sign(amount) * sign(contract_months)
    * ((abs(amount * 2400)::BIGINT + abs(contract_months)) // nullif(2 * abs(contract_months::BIGINT), 0)) AS acv_cents
FROM bookings
