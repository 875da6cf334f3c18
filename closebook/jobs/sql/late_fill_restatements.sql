-- uses: signed_fills
WITH moves AS (
    SELECT market, account, symbol, trade_date, insert_time::DATE AS arrived,
           sum(signed_quantity) AS quantity, count(*) AS fill_count
    FROM signed_fills GROUP BY ALL
), candidates AS (
    SELECT market, account, symbol, arrived AS arrival_day,
           unnest(range(min(trade_date), arrived, INTERVAL 1 DAY))::DATE AS report_day
    FROM moves GROUP BY market, account, symbol, arrived
)
SELECT arrival_day, report_day, market, account, symbol,
       sum(if(arrived < arrival_day, quantity, 0)) / if(market = 'crypto', 1e9, 1) AS position_before,
       sum(quantity) / if(market = 'crypto', 1e9, 1) AS position_after,
       sum(if(arrived = arrival_day, fill_count, 0))::BIGINT AS late_count
FROM candidates JOIN moves USING (market, account, symbol)
WHERE trade_date <= report_day AND arrived <= arrival_day
GROUP BY arrival_day, report_day, market, account, symbol
HAVING sum(if(arrived = arrival_day, quantity, 0)) <> 0
