-- uses: named_keys, listed_keys
-- Matched, orphaned and unused names per dimension.
SELECT dimension,
    count(n.is_won) FILTER (n.match_key IS NULL) AS null_rows,
    count(l.match_key) AS matched_rows,
    count(n.match_key) FILTER (l.match_key IS NULL) AS orphan_rows,
    count(DISTINCT n.match_key) FILTER (l.match_key IS NULL) AS orphan_keys,
    (SELECT count(*) FROM listed_keys u ANTI JOIN named_keys USING (dimension, match_key)
        WHERE u.dimension = d.dimension) AS unused_keys
FROM (VALUES ('products'), ('accounts'), ('sales_teams')) AS d(dimension)
LEFT JOIN named_keys n USING (dimension)
LEFT JOIN listed_keys l USING (dimension, match_key)
GROUP BY d.dimension
