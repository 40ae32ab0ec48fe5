-- uses: last_changes
-- Each month's wins as known at its end and as known now.
WITH arrivals AS (
    SELECT *, date_trunc('month', close_date) + INTERVAL 1 MONTH AS month_end,
        make_timestamp(epoch_us(received_at)) AS arrived,
        make_timestamp(min(epoch_us(received_at)) OVER later_changes) AS superseded
    FROM stg_changes
    WINDOW later_changes AS (
        PARTITION BY opportunity_id ORDER BY change_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), reported AS (
    SELECT opportunity_id, date_trunc('month', close_date)::DATE AS close_month, coalesce(close_value, 0) AS first_value
    FROM arrivals
    WHERE is_won AND arrived < month_end AND (superseded IS NULL OR superseded >= month_end)
), settled AS (
    SELECT opportunity_id, date_trunc('month', close_date)::DATE AS close_month, coalesce(close_value, 0) AS last_value
    FROM last_changes
    WHERE is_won AND close_date IS NOT NULL
)
SELECT close_month, count(first_value) AS reported_deals, coalesce(sum(first_value), 0)::BIGINT AS reported_revenue,
    count(last_value) AS final_deals, coalesce(sum(last_value), 0)::BIGINT AS final_revenue,
    count(*) FILTER (first_value IS NULL) AS added_deals, count(*) FILTER (last_value IS NULL) AS removed_deals,
    count(*) FILTER (first_value <> last_value) AS revalued_deals
FROM reported FULL JOIN settled USING (opportunity_id, close_month)
GROUP BY ALL
