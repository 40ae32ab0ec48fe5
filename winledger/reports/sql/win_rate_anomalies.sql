-- uses: stg_opportunities
-- Each quarter's win rate against that of all other quarters.
WITH quarters AS (
    SELECT year(close_date) || '-Q' || quarter(close_date) AS deal_close_quarter,
        count(*) AS total_deals, count(*) FILTER (is_won) AS won_deals
    FROM stg_opportunities
    WHERE close_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, won_deals / total_deals AS own, (
        SELECT sum(won_deals) / sum(total_deals) FROM quarters other
        WHERE other.deal_close_quarter <> quarters.deal_close_quarter
    ) AS usual
    FROM quarters
)
SELECT deal_close_quarter, total_deals, won_deals,
    (2000 * won_deals + total_deals) // (2 * total_deals) / 10 AS win_rate_pct,
    100 * (own - usual) AS excess_points,
    (own - usual) / nullif(sqrt(usual * (1 - usual) / total_deals), 0) AS deviations,
    coalesce(abs(excess_points) >= 10 AND abs(deviations) >= 4, false) AS is_suspect
FROM compared
