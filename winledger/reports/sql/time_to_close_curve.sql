-- uses: sales_fact
-- The Kaplan-Meier curve of each series.
WITH aged AS (
    SELECT series, is_won OR is_lost AS closes,
        CASE WHEN closes THEN days_to_close ELSE DATE '2026-08-17' - engage_date END AS age_days
    FROM sales_fact
    WHERE engage_date <= DATE '2026-08-17' AND age_days >= 0
), steps AS (
    SELECT series, age_days,
        (SELECT count(*) FROM aged older
            WHERE older.series IS NOT DISTINCT FROM aged.series AND older.age_days >= aged.age_days) AS at_risk,
        count(*) AS closed_deals
    FROM aged
    WHERE closes
    GROUP BY series, age_days
)
SELECT *, product(1 - closed_deals / at_risk) OVER (PARTITION BY series ORDER BY age_days) AS still_open_share
FROM steps
