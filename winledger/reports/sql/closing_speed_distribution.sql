-- uses: rep_performance_agg
-- Reps per speed class, computed in tenths.
SELECT closing_speed, count(*) AS rep_count,
    (sign(sum(days)) * ((2 * abs(sum(days)) + count(days))
        // nullif(2 * count(days), 0)))::DOUBLE / 10 AS avg_days,
    min(avg_days_to_close) AS min_days, max(avg_days_to_close) AS max_days
FROM (SELECT *, (avg_days_to_close * 10)::BIGINT AS days FROM rep_performance_agg)
GROUP BY ALL
