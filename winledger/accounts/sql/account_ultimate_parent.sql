-- uses: account_ancestors
-- Each account's topmost owner.
SELECT account_key, parent_key, max(ancestor) FILTER (next_up IS NULL) AS root_key,
    CASE WHEN root_key IS NOT NULL THEN count(*) - 1 END AS depth,
    CASE WHEN depth IS NULL THEN 'loop' WHEN depth > 0 THEN 'subsidiary'
        WHEN subsidiary_of <> '' THEN 'unknown_parent' ELSE 'root' END AS status
FROM account_ancestors
GROUP BY account_key, parent_key, subsidiary_of
