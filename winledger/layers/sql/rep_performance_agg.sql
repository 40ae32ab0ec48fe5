-- uses: rep_results, peer_thresholds
-- The rep scorecard.
SELECT r.*, p25_days AS threshold_fast_closer, p75_days AS threshold_slow_closer,
    p90_days AS threshold_needs_coaching, mean_days AS threshold_mean_days,
    CASE WHEN win_rate_pct >= p75_win_rate THEN 'Green' WHEN win_rate_pct >= p50_win_rate THEN 'Yellow'
        ELSE 'Red' END AS g4g_status,
    CASE WHEN avg_days_to_close IS NULL THEN 'No Closed Deals' WHEN avg_days_to_close < p25_days THEN 'Fast Closer'
        WHEN avg_days_to_close <= p75_days THEN 'Average' WHEN avg_days_to_close <= p90_days THEN 'Slow Closer'
        ELSE 'Needs Coaching' END AS closing_speed
FROM rep_results r, peer_thresholds
