WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
           dense_rank() OVER (ORDER BY doc_id NULLS LAST) AS turn,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, turn, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed
), judged AS (
    SELECT *, place + 12 <= n_words AND turn > min(turn) OVER (PARTITION BY phrase) AS repeats
    FROM windows
), marked AS (
    SELECT line, place, word, bool_or(repeats) OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN marked USING (line)
GROUP BY line, doc_id
