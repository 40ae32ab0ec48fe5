-- uses: stg_opportunities, stg_changes
-- Deals whose exported row is not their last change before the export.
WITH expected AS (
    SELECT * FROM stg_changes
    WHERE changed_utc < DATE '2026-08-17'
    QUALIFY change_no = max(change_no) OVER (PARTITION BY opportunity_id)
), closest AS (
    SELECT c.opportunity_id, change_id, is_deleted, d.opportunity_id IS NOT NULL AS is_exported, [name FOR name IN [
        CASE WHEN d.sales_agent IS DISTINCT FROM c.sales_agent THEN 'sales_agent' END,
        CASE WHEN d.product IS DISTINCT FROM c.product THEN 'product' END,
        CASE WHEN d.account IS DISTINCT FROM c.account THEN 'account' END,
        CASE WHEN d.deal_stage IS DISTINCT FROM c.deal_stage THEN 'deal_stage' END,
        CASE WHEN d.engage_date IS DISTINCT FROM c.engage_date THEN 'engage_date' END,
        CASE WHEN d.close_date IS DISTINCT FROM c.close_date THEN 'close_date' END,
        CASE WHEN d.close_value IS DISTINCT FROM c.close_value THEN 'close_value' END
    ] IF name IS NOT NULL] AS differing,
    coalesce(d.sales_agent <> c.sales_agent OR d.product <> c.product OR d.account <> c.account
        OR d.deal_stage <> c.deal_stage OR d.engage_date <> c.engage_date OR d.close_date <> c.close_date
        OR d.close_value <> c.close_value, false) AS contradicts
    FROM expected c LEFT JOIN stg_opportunities d ON d.opportunity_id = c.opportunity_id
    QUALIFY row_number() OVER (PARTITION BY c.opportunity_id ORDER BY contradicts, len(differing), differing) = 1
)
SELECT opportunity_id, change_id AS last_change_id,
    CASE WHEN is_deleted THEN 'deleted_in_feed' WHEN contradicts THEN 'differs' WHEN is_exported THEN 'value_lacking'
        ELSE 'missing_from_export' END AS finding,
    CASE WHEN finding IN ('differs', 'value_lacking') THEN array_to_string(differing, ',') END AS differing_columns
FROM closest
WHERE is_deleted = is_exported OR (is_exported AND len(differing) > 0)
