-- uses: rep_performance_agg
-- Reps per status.
SELECT g4g_status, count(*) AS rep_count,
    (2 * sum((win_rate_pct * 10)::BIGINT) + count(*)) // (2 * count(*)) / 10 AS avg_win_rate,
    (sign(sum(total_revenue)) * ((2 * abs(sum(total_revenue)) + count(total_revenue))
        // nullif(2 * count(total_revenue), 0)))::DOUBLE AS avg_revenue
FROM rep_performance_agg
GROUP BY ALL
