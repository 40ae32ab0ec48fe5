-- The words that each document loses to windows of thirteen words that an earlier document has.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), kept AS (
    SELECT doc_id, word, place FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
)
SELECT doc_id, len(any_value(words)) AS n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
GROUP BY doc_id
