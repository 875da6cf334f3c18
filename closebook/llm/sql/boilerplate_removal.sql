WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, digest, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, md5(text) AS digest, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT content, count(DISTINCT source) AS sites, count(DISTINCT digest) FILTER (source IS NOT NULL) AS texts
    FROM lines GROUP BY content
), judged AS (
    SELECT *, content <> '' AND (sites >= 4 OR sites >= 2 AND texts >= 4) AS removed
    FROM lines JOIN spread USING (content)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
           count(*) AS n_lines, count(*) FILTER (removed) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
