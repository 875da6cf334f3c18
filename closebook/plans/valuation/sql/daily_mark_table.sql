WITH own AS (
    SELECT mark_date, upper(symbol) AS currency, coalesce(price, 0) AS mark, source, mark_id
    FROM daily_marks
    WHERE source = 'desk'
       OR (source = 'aggregator' AND name IS NOT NULL
           AND name NOT IN (SELECT name FROM report_rules WHERE kind = 'denied_name'))
    QUALIFY row_number() OVER (PARTITION BY mark_date, upper(symbol) ORDER BY source, mark_id) = 1
), borrowed AS (
    SELECT own.mark_date, upper(r.name) AS currency, own.mark, own.source
    FROM report_rules r JOIN own ON r.kind = 'mark_alias' AND own.currency = upper(r.target)
    QUALIFY row_number() OVER (PARTITION BY mark_date, upper(r.name) ORDER BY source, mark_id) = 1
)
SELECT * FROM borrowed
UNION ALL
SELECT * EXCLUDE (mark_id) FROM own ANTI JOIN borrowed USING (mark_date, currency)
