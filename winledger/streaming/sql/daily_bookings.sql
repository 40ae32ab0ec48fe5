-- Bookings per day, on time and late.
SELECT make_timestamp(epoch_us(booked_at))::DATE AS booking_date,
    count(*) FILTER (NOT is_late) AS on_time_bookings,
    coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS on_time_amount,
    count(*) FILTER (is_late) AS late_bookings, coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_amount
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(booked_at) > 72 * 3600000000 AS is_late FROM bookings)
GROUP BY ALL
