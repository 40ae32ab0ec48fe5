-- uses: listed_accounts
-- Every account paired with itself and each of its ancestors, up to where a loop closes.
WITH RECURSIVE links AS (
    SELECT child.account_key, parent.account_key AS parent_key, child.subsidiary_of
    FROM listed_accounts child
    LEFT JOIN listed_accounts parent ON parent.account_key = nullif(lower(child.subsidiary_of), '')
), walk(account_key, ancestor, next_up) AS (
    SELECT account_key, account_key, parent_key FROM links
    UNION
    SELECT walk.account_key, links.account_key, links.parent_key FROM walk JOIN links ON links.account_key = next_up
)
SELECT * FROM walk JOIN links USING (account_key)
