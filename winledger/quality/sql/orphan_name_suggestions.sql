-- uses: named_keys, listed_keys
-- Every orphan compared with every listed name.
-- DuckDB counts edits in bytes, so each pair is first respelled in an alphabet of one-byte characters.
WITH orphans AS (
    SELECT dimension, match_key AS orphan_key, count(*) AS deals
    FROM named_keys ANTI JOIN listed_keys USING (dimension, match_key)
    WHERE match_key <> ''
    GROUP BY ALL
), pairs AS (
    SELECT dimension, orphan_key, match_key, list_distinct(string_split(orphan_key || match_key, '')) AS alphabet
    FROM orphans JOIN listed_keys USING (dimension)
    WHERE match_key <> ''
        AND CASE WHEN abs(length(orphan_key) - length(match_key)) <= 2 THEN levenshtein(orphan_key, match_key) <= 8 END
), nearest AS (
    SELECT dimension, orphan_key, match_key AS suggested_key, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(orphan_key, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(match_key, '')], '')
    ) AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY dimension, orphan_key ORDER BY distance, match_key) = 1
)
SELECT * FROM orphans LEFT JOIN nearest USING (dimension, orphan_key)
