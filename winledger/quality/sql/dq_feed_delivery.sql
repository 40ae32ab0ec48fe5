-- Events, repeats and delays per feed and day of arrival.
SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(DISTINCT id) AS events,
    count(*) - count(DISTINCT id) AS repeated_deliveries,
    count(DISTINCT id) FILTER (delay > 72 * 3600000000) AS late_events, max(delay) / 3600000000 AS max_delay_hours
FROM (
    SELECT 'opportunity_changes', change_id, received_at, epoch_us(received_at) - epoch_us(changed_at)
    FROM opportunity_changes
    UNION ALL
    SELECT 'bookings', booking_id, received_at, epoch_us(received_at) - epoch_us(booked_at) FROM bookings
) AS deliveries(feed, id, received_at, delay)
GROUP BY ALL
