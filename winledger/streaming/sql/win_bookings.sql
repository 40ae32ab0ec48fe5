-- uses: stg_changes
-- Every win with the bookings near it.
SELECT change_id, booking_id, c.opportunity_id, changed_at, close_value, booked_at, amount::DOUBLE AS amount
FROM stg_changes c
LEFT JOIN (SELECT DISTINCT * FROM bookings) b ON b.opportunity_id = c.opportunity_id
    AND epoch_us(booked_at) - epoch_us(changed_at) BETWEEN -7 * 86400000000 AND 30 * 86400000000
WHERE is_won
