-- uses: deals_with_reps
-- Each team's mean against that of all others.
WITH measured AS (
    UNPIVOT (
        SELECT regional_office, manager, if(is_won, 100, 0)::BIGINT AS win_rate,
            if(is_won, close_value, NULL) AS close_value, if(is_won, days_to_close, NULL) AS days_to_close
        FROM deals_with_reps
        WHERE manager <> ''
    ) ON win_rate, close_value, days_to_close INTO NAME metric VALUE amount
), overall AS (
    SELECT metric, count(*) AS all_count, sum(amount) AS all_sum, var_samp(amount) AS spread FROM measured GROUP BY ALL
)
SELECT regional_office, manager, metric, count(*) AS value_count, avg(amount) AS team_mean,
    (all_sum - sum(amount)) / nullif(all_count - value_count, 0) AS others_mean,
    CASE WHEN spread > 0 AND value_count >= 30 AND all_count - value_count >= 30
        THEN (team_mean - others_mean) / sqrt(spread * (1 / value_count + 1 / (all_count - value_count))) END AS z_score
FROM measured JOIN overall USING (metric)
GROUP BY regional_office, manager, metric, all_count, all_sum, spread
