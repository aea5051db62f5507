"""DuckDB reference queries for independently verifying the results of the exact corpus queries."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(bare) AS text_sha256
FROM normalised
WINDOW by_merit AS (PARTITION BY bare ORDER BY n_code_points DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words),
judged AS (
    SELECT *, place + 20 <= n_words
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
    FROM windows),
covered AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
