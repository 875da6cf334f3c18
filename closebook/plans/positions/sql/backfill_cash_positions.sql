-- uses: signed_fills
WITH held AS (
    SELECT report_day, account, endpoint, symbol, sum(signed_quantity) / 1e9 AS position
    FROM (SELECT DISTINCT trade_date AS report_day FROM fills)
    JOIN signed_fills ON feed = 'backfill' AND market = 'crypto' AND trade_date <= report_day
    GROUP BY ALL
), closes AS (
    SELECT mark_date AS report_day, endpoint, symbol, first(price ORDER BY mark_id) AS closing_price
    FROM daily_marks WHERE source = 'venue' GROUP BY ALL
)
SELECT * FROM held LEFT JOIN closes USING (report_day, endpoint, symbol)
