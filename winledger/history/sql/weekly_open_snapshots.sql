-- uses: priced_changes, listed_reps
-- Every Monday joined to the changes in force at its start.
WITH mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(changed_utc)), max(changed_utc), INTERVAL 7 DAY)) AS monday
    FROM priced_changes
)
SELECT monday::DATE AS snapshot_date, regional_office, deal_stage, count(*) AS open_deals,
    coalesce(sum(list_price), 0)::BIGINT AS open_value,
    coalesce(sum(list_price) FILTER (date_trunc('quarter', expected_close_date) = date_trunc('quarter', monday)), 0)
        ::BIGINT AS due_in_quarter_value
FROM mondays
JOIN priced_changes c ON changed_utc < monday AND monday <= next_utc AND is_open
LEFT JOIN listed_reps ON agent_key = lower(c.sales_agent)
GROUP BY ALL
