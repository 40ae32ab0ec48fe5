-- uses: deals_with_reps
-- Monthly revenue per office, each month joined to all of the office's months.
WITH monthly AS (
    SELECT regional_office, date_trunc('month', close_date)::DATE AS close_month, count(*) AS won_deals,
        coalesce(sum(close_value), 0)::BIGINT AS revenue
    FROM deals_with_reps
    WHERE is_won AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    sum(e.revenue) FILTER (e.close_month >= date_trunc('quarter', m.close_month))::BIGINT AS quarter_to_date,
    sum(e.revenue) FILTER (date_diff('month', e.close_month, m.close_month) < 12)::BIGINT AS trailing_12_months,
    coalesce(max(e.revenue) FILTER (date_diff('month', e.close_month, m.close_month) = 12), 0) AS prior_year_revenue,
    100 * (m.revenue - prior_year_revenue) / nullif(prior_year_revenue, 0) AS yoy_growth_pct
FROM monthly m
JOIN monthly e ON e.regional_office IS NOT DISTINCT FROM m.regional_office AND e.close_month <= m.close_month
GROUP BY m.regional_office, m.close_month, m.won_deals, m.revenue
