-- uses: stg_opportunities
-- Revenue by first and later purchases.
WITH typed AS (
    SELECT *, nullif(lower(account), '') AS customer, CASE
        WHEN customer IS NULL THEN 'unattributed'
        WHEN close_date = min(close_date) OVER (PARTITION BY lower(account)) THEN 'new'
        ELSE 'expansion' END AS revenue_type
    FROM stg_opportunities
    WHERE is_won AND close_date IS NOT NULL
), monthly AS (
    SELECT date_trunc('month', close_date)::DATE AS close_month, revenue_type, count(*) AS won_deals,
        count(DISTINCT customer) AS customers, coalesce(sum(close_value), 0)::BIGINT AS revenue
    FROM typed
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY close_month), 0) AS share_of_month FROM monthly
