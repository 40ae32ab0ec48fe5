-- uses: dq_referential_integrity
-- The checks and their consequence under each policy.
WITH checks(check_name, failing, checked) AS (
    SELECT 'dropped_deals', count(*) - (SELECT count(*) FROM stg_opportunities), count(*) FROM opportunities
    UNION ALL
    SELECT 'won_without_value', count(*) - count(close_value), count(*) FROM stg_opportunities WHERE is_won
    UNION ALL
    SELECT CASE dimension WHEN 'products' THEN 'orphan_product' WHEN 'accounts' THEN 'orphan_account'
        ELSE 'orphan_agent' END, orphan_rows, null_rows + matched_rows + orphan_rows
    FROM dq_referential_integrity
    UNION ALL
    SELECT 'repeated_keys', count(*) FILTER (row_count > 1), count(*) FROM listed_keys
), judged AS (
    SELECT policy, checks.*, 100 * failing <= allowed * checked AS passed,
        bool_and(100 * failing <= allowed * checked) OVER (PARTITION BY policy) AS published
    FROM checks, (VALUES ('strict', 0), ('tolerant', 10)) AS policies(policy, allowed)
)
SELECT *, CASE WHEN published THEN (SELECT count(*) FROM stg_opportunities) ELSE 0 END AS target_rows FROM judged
