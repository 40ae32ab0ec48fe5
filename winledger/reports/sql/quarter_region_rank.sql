-- uses: quarterly_metrics_agg
-- Offices against their quarter's mean, computed in tenths.
SELECT deal_close_quarter, regional_office, total_deals, win_rate_pct,
    (2 * rates + offices) // (2 * offices) / 10 AS avg_win_rate_for_quarter,
    sign(excess) * ((2 * abs(excess) + offices) // (2 * offices)) / 10 AS variance_from_quarter_avg,
    rank() OVER (PARTITION BY deal_close_quarter ORDER BY win_rate_pct DESC) AS rank_in_quarter
FROM (
    SELECT *, sum((win_rate_pct * 10)::BIGINT) OVER same_quarter AS rates, count(*) OVER same_quarter AS offices,
        (win_rate_pct * 10)::BIGINT * offices - rates AS excess
    FROM quarterly_metrics_agg
    WINDOW same_quarter AS (PARTITION BY deal_close_quarter)
)
