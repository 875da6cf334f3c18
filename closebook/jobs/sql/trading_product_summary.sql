-- uses: reportable_positions
SELECT trade_date, product, symbol, endpoint, account, sum(nano) / 1e9 AS position
FROM reportable_positions GROUP BY ALL
