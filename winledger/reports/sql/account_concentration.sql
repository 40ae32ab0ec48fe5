-- uses: stg_opportunities
-- Customers ranked by won revenue.
SELECT *, row_number() OVER ranking AS revenue_rank, (sum(revenue) OVER ranking)::BIGINT AS cumulative_revenue,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT lower(account) AS account_key, count(*) AS won_deals, coalesce(sum(close_value), 0)::BIGINT AS revenue
    FROM stg_opportunities
    WHERE is_won AND account <> ''
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC, account_key)
