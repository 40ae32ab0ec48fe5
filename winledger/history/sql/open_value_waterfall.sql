-- uses: priced_changes
-- Monthly flows of open value, with the closing value counted independently of them.
WITH moves AS (
    SELECT *, date_trunc('month', changed_utc) AS began, coalesce(list_price, 0) AS worth,
        lag(is_open, 1, false) OVER deal AS was_open, lag(coalesce(list_price, 0)) OVER deal AS earlier_worth
    FROM priced_changes
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_no)
), monthly AS (
    SELECT began::DATE AS month_start,
        coalesce(sum(worth) FILTER (is_open AND NOT was_open), 0)::BIGINT AS added_value,
        coalesce(sum(worth - earlier_worth) FILTER (is_open AND was_open), 0)::BIGINT AS repriced_value,
        coalesce(sum(earlier_worth) FILTER (was_open AND is_won), 0)::BIGINT AS won_value,
        coalesce(sum(earlier_worth) FILTER (was_open AND deal_stage = 'closed_lost' AND NOT is_deleted), 0)::BIGINT
            AS lost_value,
        coalesce(sum(earlier_worth) FILTER (was_open AND is_deleted), 0)::BIGINT AS deleted_value,
        (SELECT coalesce(sum(list_price), 0)::BIGINT FROM priced_changes c WHERE c.is_open
            AND c.changed_utc < began + INTERVAL 1 MONTH AND c.next_utc >= began + INTERVAL 1 MONTH) AS closing_value
    FROM moves
    GROUP BY began
)
SELECT month_start, lag(closing_value, 1, 0) OVER (ORDER BY month_start) AS opening_value, * EXCLUDE (month_start)
FROM monthly
