-- uses: named_keys, listed_keys
-- Names listed more than once.
SELECT dimension, match_key, row_count, variants, count(is_won) AS deals,
    count(is_won) * (row_count - 1) AS extra_rows,
    (coalesce(sum(close_value) FILTER (is_won), 0) * (row_count - 1))::BIGINT AS extra_revenue
FROM listed_keys LEFT JOIN named_keys USING (dimension, match_key)
WHERE row_count > 1
GROUP BY dimension, match_key, row_count, variants
