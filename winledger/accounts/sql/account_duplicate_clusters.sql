-- uses: listed_accounts
-- Every name compared with every other, and the links followed to their end.
-- DuckDB counts edits in bytes, so each pair is first respelled in an alphabet of one-byte characters.
WITH RECURSIVE names AS (
    SELECT account_key, regexp_replace(account_key, '[^\p{L}\p{N}]', '', 'g') AS bare FROM listed_accounts
), pairs AS (
    SELECT a.account_key AS one, b.account_key AS other, a.bare AS one_bare, b.bare AS other_bare,
        list_distinct(string_split(a.bare || b.bare, '')) AS alphabet
    FROM names a, names b
    WHERE a.bare <> '' AND b.bare <> ''
        AND CASE WHEN abs(length(a.bare) - length(b.bare)) <= 1 THEN levenshtein(a.bare, b.bare) <= 4 END
), links AS MATERIALIZED (
    SELECT one, other FROM pairs
    WHERE levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(one_bare, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(other_bare, '')], '')
    ) <= 1
), reach(account_key, reached) AS (
    SELECT account_key, account_key FROM names
    UNION
    SELECT account_key, other FROM reach JOIN links ON one = reached
)
SELECT account_key, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY account_key
