-- uses: rep_results
-- Cut points and means over all reps, computed in tenths.
SELECT count(*) AS reps, count(days) AS timed_reps,
    round(quantile_cont(days::DOUBLE, 0.25)::DECIMAL(18, 2))::DOUBLE / 10 AS p25_days,
    round(quantile_cont(days::DOUBLE, 0.75)::DECIMAL(18, 2))::DOUBLE / 10 AS p75_days,
    round(quantile_cont(days::DOUBLE, 0.9)::DECIMAL(18, 2))::DOUBLE / 10 AS p90_days,
    (sign(sum(days)) * ((2 * abs(sum(days)) + count(days))
        // nullif(2 * count(days), 0)))::DOUBLE / 10 AS mean_days,
    round(quantile_cont(rate::DOUBLE, 0.5)::DECIMAL(18, 2))::DOUBLE / 10 AS p50_win_rate,
    round(quantile_cont(rate::DOUBLE, 0.75)::DECIMAL(18, 2))::DOUBLE / 10 AS p75_win_rate,
    (2 * sum(rate) + count(*)) // nullif(2 * count(*), 0) / 10 AS mean_win_rate
FROM (SELECT (avg_days_to_close * 10)::BIGINT AS days, (win_rate_pct * 10)::BIGINT AS rate FROM rep_results)
