-- uses: last_changes
-- Each deal's latest state.
SELECT opportunity_id, change_id AS last_change_id, changed_at, sales_agent, product, account, deal_stage,
    expected_close_date, close_date, close_value
FROM last_changes
WHERE NOT is_deleted
