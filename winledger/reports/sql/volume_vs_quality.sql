-- uses: quarterly_metrics_agg
-- Ranks by volume and by win rate.
SELECT deal_close_quarter, regional_office, total_deals, win_rate_pct,
    rank() OVER (PARTITION BY deal_close_quarter ORDER BY total_deals DESC) AS volume_rank,
    rank() OVER (PARTITION BY deal_close_quarter ORDER BY win_rate_pct DESC) AS win_rate_rank,
    win_rate_rank - volume_rank AS rank_gap
FROM quarterly_metrics_agg
