-- uses: deals_with_reps
-- Reps who start and stop in each office and quarter.
WITH careers AS (
    SELECT regional_office, lower(sales_agent) AS rep, date_trunc('quarter', engage_date) AS began,
        min(began) OVER own AS first_quarter, max(began) OVER own AS last_quarter,
        count(*) FILTER (NOT is_won AND NOT is_lost) OVER own AS open_deals
    FROM deals_with_reps
    WHERE sales_agent <> ''
    WINDOW own AS (PARTITION BY lower(sales_agent))
)
SELECT regional_office, year(began) || '-Q' || quarter(began) AS active_quarter, count(*) AS active_reps,
    count(*) FILTER (began = first_quarter) AS first_seen_reps,
    count(*) FILTER (began = last_quarter) AS last_seen_reps,
    coalesce(sum(open_deals) FILTER (began = last_quarter), 0)::BIGINT AS open_deals_left
FROM (SELECT DISTINCT * FROM careers WHERE began IS NOT NULL)
GROUP BY ALL
