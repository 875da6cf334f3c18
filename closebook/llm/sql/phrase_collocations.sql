WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 30
), weakest AS (
    SELECT c.lang, c.words, c.f AS a, l.f AS l, r.f AS r,
           (2000000 * c.f::HUGEINT // (l.f + r.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, words[i:j] AS words, f
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM weakest w
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = w.lang AND i.words = w.words AND 100 * i.f >= 80 * w.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN sizes USING (lang)
QUALIFY rank <= 2000
