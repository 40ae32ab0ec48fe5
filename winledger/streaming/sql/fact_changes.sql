-- uses: priced_changes, listed_reps, listed_accounts
-- Enriched changes.
SELECT change_id, changed_at, opportunity_id, coalesce(r.sales_agent, c.sales_agent) AS sales_agent, manager,
    regional_office, product, list_price, c.account, sector, deal_stage, close_value,
    CASE WHEN close_value >= 30000 THEN 'Large' WHEN close_value >= 10000 THEN 'Medium'
        WHEN close_value > 0 THEN 'Small' ELSE 'Unknown' END AS deal_size_category,
    year(close_date) || '-Q' || quarter(close_date) AS deal_close_quarter
FROM priced_changes c
LEFT JOIN listed_reps r ON agent_key = lower(c.sales_agent)
LEFT JOIN listed_accounts ON account_key = lower(c.account)
WHERE NOT is_deleted
