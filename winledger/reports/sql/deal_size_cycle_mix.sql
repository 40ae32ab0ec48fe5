-- uses: sales_fact
-- Wins by series, size and cycle.
SELECT series, deal_size_category, sales_cycle_category, count(*) AS won_deals,
    count(*) - count(days_to_close) AS undated_deals, coalesce(sum(close_value), 0)::BIGINT AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY series) AS share_of_series_deals
FROM sales_fact
WHERE is_won
GROUP BY 1, 2, 3
