-- uses: stg_opportunities, last_changes
-- The staged deals after all changes.
SELECT *, NULL::BIGINT AS last_change_id FROM stg_opportunities ANTI JOIN last_changes USING (opportunity_id)
UNION ALL
SELECT opportunity_id, sales_agent, product, account, deal_stage, engage_date, close_date, close_value,
    is_won, deal_stage = 'closed_lost', close_date - engage_date, change_id
FROM last_changes
WHERE NOT is_deleted
