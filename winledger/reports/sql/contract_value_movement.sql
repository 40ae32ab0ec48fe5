-- uses: booking_cents
-- The balance of every account in every month, compared with the month before.
WITH terms AS (
    SELECT lower(trim(account, ' ')) AS account_key, date_trunc('month', make_timestamp(epoch_us(booked_at))) AS began,
        contract_months, acv_cents
    FROM booking_cents
    WHERE amount IS NOT NULL AND contract_months > 0 AND account_key <> ''
), balances AS (
    SELECT account_key, month_start, sum(CASE
        WHEN date_diff('month', began, month_start) BETWEEN 0 AND contract_months - 1 THEN acv_cents
        ELSE 0 END) AS later
    FROM terms, (SELECT unnest(generate_series(min(began), max(began), INTERVAL 1 MONTH)) AS month_start FROM terms)
    GROUP BY ALL
)
SELECT month_start::DATE AS month_start,
    coalesce(sum(later) FILTER (earlier = 0), 0) / 100 AS new_value,
    coalesce(sum(later - earlier) FILTER (earlier <> 0 AND later <> 0 AND later > earlier), 0) / 100 AS expansion_value,
    coalesce(sum(later - earlier) FILTER (earlier <> 0 AND later <> 0 AND later < earlier), 0) / 100
        AS contraction_value,
    coalesce(sum(-earlier) FILTER (later = 0), 0) / 100 AS churned_value,
    sum(later) / 100 AS closing_value, count(*) FILTER (later <> 0) AS active_accounts
FROM (SELECT *, lag(later, 1, 0) OVER (PARTITION BY account_key ORDER BY month_start) AS earlier FROM balances)
GROUP BY ALL
