-- uses: stg_opportunities
-- Figures per cleaned stage.
SELECT deal_stage, count(*) AS total_deals, sum(close_value)::BIGINT AS total_revenue,
    sign(sum(close_value)) * ((200 * abs(sum(close_value)) + count(close_value))
        // nullif(2 * count(close_value), 0)) / 100 AS avg_deal_value,
    sign(sum(days_to_close)) * ((20 * abs(sum(days_to_close)) + count(days_to_close))
        // nullif(2 * count(days_to_close), 0)) / 10 AS avg_days_to_close,
    count(*) FILTER (is_won) AS won_count, count(*) FILTER (is_lost) AS lost_count
FROM stg_opportunities
GROUP BY ALL
