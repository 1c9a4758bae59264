WITH sources AS (
    SELECT row_number() OVER () AS line, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT line, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM sources
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1), lambda i: array_to_string(words[i:i + 12], ' ')
    )) AS phrase
    FROM worded WHERE line IS NULL AND len(words) > 0
), placed AS (
    SELECT line, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS start,
           unnest(words) AS word
    FROM worded WHERE line IS NOT NULL
), runs AS (
    SELECT line, n_words, start, list(word) OVER (
        PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), passages AS (
    SELECT line, start, array_to_string(run[1:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= n_words - start + 1
), hit_words AS (
    SELECT line, item_id, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (phrase)
), hits AS (
    SELECT line, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (line)
WHERE line IS NOT NULL
