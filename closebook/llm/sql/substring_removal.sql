WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 19)) AS start,
           unnest([array_to_string(words[i + 1:i + 20], ' ') FOR i IN range(len(words) - 19)]) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1)
), runs AS (
    SELECT doc_id, min(place) AS start, max(place) + 1 AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
), spans AS (
    SELECT doc_id, sum(stop - start) AS n_removed,
           to_json(list({'start': start, 'stop': stop} ORDER BY start))::VARCHAR AS spans
    FROM runs GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(spans.spans, '[]') AS spans
FROM texts LEFT JOIN spans USING (doc_id) LEFT JOIN kept USING (doc_id)
