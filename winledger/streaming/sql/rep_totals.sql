-- uses: last_changes, listed_products
-- Each rep's deals in their latest state.
SELECT lower(sales_agent) AS agent_key, count(*) FILTER (is_won) AS won_deals,
    count(*) FILTER (deal_stage = 'closed_lost') AS lost_deals, count(*) FILTER (is_open) AS open_deals,
    coalesce(sum(close_value) FILTER (is_won), 0)::BIGINT AS won_revenue,
    coalesce(sum(sales_price) FILTER (is_open), 0)::BIGINT AS open_value,
    (2000 * won_deals + count(*)) // (2 * count(*)) / 10 AS win_rate_pct
FROM last_changes c LEFT JOIN listed_products ON product_key = lower(c.product)
WHERE NOT is_deleted
GROUP BY agent_key
