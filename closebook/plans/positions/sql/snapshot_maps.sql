WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS snapshot, row_number() OVER (PARTITION BY s) AS copy_no, s.*
    FROM position_snapshots s
), texts AS (
    UNPIVOT numbered ON COLUMNS('^(long|short|mark)_') INTO NAME map_name VALUE map_text
), entries AS (
    SELECT * EXCLUDE (map_text), string_split(unnest(string_split(map_text, ',')), '=>') AS entry
    FROM texts
)
SELECT * EXCLUDE (entry), trim(trim(entry[1]), '"') AS symbol,
       try_cast(trim(trim(entry[2]), '"') AS DOUBLE) AS number
FROM entries WHERE len(entry) = 2 AND isfinite(number)
