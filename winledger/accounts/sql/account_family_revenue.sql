-- uses: account_ultimate_parent, stg_opportunities
-- Won revenue of each account and all below it.
SELECT ancestor AS account_key, count(DISTINCT member.account_key) - 1 AS subsidiaries,
    coalesce(sum(close_value) FILTER (member.account_key = ancestor), 0)::BIGINT AS own_revenue,
    count(is_won) AS family_won_deals, coalesce(sum(close_value), 0)::BIGINT AS family_revenue
FROM account_ancestors member
LEFT JOIN stg_opportunities ON is_won AND lower(account) = member.account_key
WHERE ancestor IN (SELECT account_key FROM account_ultimate_parent WHERE status <> 'loop')
GROUP BY ancestor
