-- uses: account_loads
-- Accounts, reps and revenue per territory.
WITH joined AS (
    SELECT territory, account_key, sales_agent, is_won, close_value
    FROM account_loads FULL JOIN stg_opportunities ON lower(account) = account_key
    UNION ALL BY NAME
    SELECT territory FROM territory_claims
)
SELECT territory, count(DISTINCT account_key) AS accounts,
    count(DISTINCT account_key) FILTER (is_won IS NOT NULL) AS worked_accounts,
    count(DISTINCT nullif(lower(sales_agent), '')) AS reps, count(is_won) AS total_deals,
    coalesce(sum(close_value) FILTER (is_won), 0)::BIGINT AS won_revenue,
    won_revenue / nullif(accounts, 0) AS revenue_per_account, won_revenue / nullif(reps, 0) AS revenue_per_rep
FROM joined
GROUP BY territory
