-- uses: stg_changes
-- Every version of every deal.
WITH openings AS (
    SELECT *, (sales_agent, product, account, deal_stage, engage_date, close_date, close_value,
        expected_close_date, is_deleted) AS state
    FROM stg_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY opportunity_id ORDER BY change_no)
)
SELECT opportunity_id, row_number() OVER deal AS version_no, change_id, sales_agent, product, account, deal_stage,
    engage_date, close_date, close_value, expected_close_date, is_deleted,
    changed_at AS valid_from, lead(changed_at) OVER deal AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_no)
