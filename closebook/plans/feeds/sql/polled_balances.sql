-- uses: balance_feed_normalise, report_days
WITH instants AS (
    SELECT DISTINCT 'cut' AS instant, as_of::DATE AS report_day,
           as_of::DATE + TIME '16:00' AS wall_time
    FROM balance_feeds
    UNION ALL
    SELECT 'midnight', report_day,
           timezone('America/Chicago', timezone('UTC', (report_day + 1)::TIMESTAMP))
    FROM report_days
), in_span AS (
    SELECT * FROM instants JOIN balance_feed_normalise ON as_of <= wall_time + INTERVAL 5 MINUTE
    WHERE shape = 'equity' OR as_of >= wall_time - INTERVAL 180 MINUTE
    QUALIFY shape <> 'typed'
         OR as_of = max(as_of) OVER (PARTITION BY instant, report_day, account, shape)
)
SELECT instant, report_day, account, endpoint, currency, balance_type, sub_key, balance, as_of
FROM in_span
QUALIFY balance <> 0 AND row_number() OVER (
    PARTITION BY instant, report_day, account, endpoint, currency, balance_type, sub_key
    ORDER BY as_of DESC, balance DESC NULLS LAST
) = 1
