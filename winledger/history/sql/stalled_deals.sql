-- uses: stage_stays, last_changes, listed_products
-- Open deals beyond their stage's 90th percentile.
SELECT opportunity_id, c.sales_agent, stage AS deal_stage, entered_at,
    ((SELECT epoch_us(max(changed_at)) FROM opportunity_changes) - epoch_us(entered_at)) / 86400e6 AS days_in_stage,
    threshold_days, sales_price AS list_price
FROM stage_stays
JOIN (SELECT stage, quantile_cont(days, 0.9) AS threshold_days FROM stage_stays GROUP BY stage) USING (stage)
JOIN last_changes c USING (opportunity_id)
LEFT JOIN listed_products ON product_key = lower(c.product)
WHERE next_stage IS NULL AND is_open AND days_in_stage > threshold_days
