WITH texts AS (
    SELECT NULL AS item_id, doc_id, text FROM documents
    UNION ALL SELECT item_id::VARCHAR, NULL, text FROM benchmark
), words AS (
    SELECT item_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS length,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM words WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, length, unnest(range(len(words) - length + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + length], ' ') FOR i IN range(len(words) - length + 1)]) AS phrase
    FROM words, (SELECT DISTINCT length FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS place
    FROM phrases JOIN windows USING (length, phrase)
), runs AS (
    SELECT doc_id, min(place) AS start, max(place) + 1 AS stop
    FROM (SELECT *, place - dense_rank() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM hits)
    GROUP BY doc_id, run
), spans AS (
    SELECT doc_id, sum(stop - start) AS n_hit,
           to_json(list({'start': start, 'stop': stop} ORDER BY start))::VARCHAR AS spans
    FROM runs GROUP BY doc_id
), items AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id)) AS ids FROM hits WHERE item_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * spans.n_hit >= len(words), false) AS contaminated, coalesce(spans.spans, '[]') AS spans
FROM words LEFT JOIN spans USING (doc_id) LEFT JOIN items USING (doc_id)
WHERE doc_id IS NOT NULL
