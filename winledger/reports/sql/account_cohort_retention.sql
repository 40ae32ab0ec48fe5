-- uses: stg_opportunities
-- Repeat buying by first-purchase quarter.
WITH purchases AS (
    SELECT lower(account) AS customer, date_trunc('quarter', close_date) AS bought, close_value,
        min(bought) OVER (PARTITION BY lower(account)) AS cohort
    FROM stg_opportunities
    WHERE is_won AND close_date IS NOT NULL AND account <> ''
)
SELECT year(cohort) || '-Q' || quarter(cohort) AS cohort_quarter,
    date_diff('month', cohort, bought) // 3 AS quarters_since,
    cohort_size, count(DISTINCT customer) AS buying_customers, buying_customers / cohort_size AS retention,
    coalesce(sum(close_value), 0)::BIGINT AS revenue
FROM purchases
JOIN (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM purchases GROUP BY cohort) USING (cohort)
GROUP BY 1, 2, 3
