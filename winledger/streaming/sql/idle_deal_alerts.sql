-- uses: stg_changes
-- Open changes followed by more than 720 hours of silence.
SELECT change_id, opportunity_id, sales_agent, deal_stage, changed_at + INTERVAL 720 HOUR AS alert_at
FROM stg_changes
QUALIFY is_open AND epoch_us(changed_at) + 720 * 3600000000 < epoch_us(coalesce(
    lead(changed_at) OVER (PARTITION BY opportunity_id ORDER BY change_no),
    (SELECT max(changed_at) FROM opportunity_changes)
))
