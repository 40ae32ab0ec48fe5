-- uses: stg_changes
-- Each unbroken run of a deal in one stage.
WITH entries AS (
    SELECT *, CASE WHEN is_deleted THEN 'deleted' ELSE deal_stage END AS stage
    FROM stg_changes
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY opportunity_id ORDER BY change_no)
)
SELECT opportunity_id, sales_agent, stage, changed_at AS entered_at, lead(stage) OVER deal AS next_stage,
    (epoch_us(lead(changed_at) OVER deal) - epoch_us(changed_at)) / 86400e6 AS days
FROM entries
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_no)
