-- uses: reportable_positions
SELECT trade_date, client, endpoint, account, symbol, list(product ORDER BY product) AS products,
       list(nano / 1e9 ORDER BY product) AS positions
FROM reportable_positions GROUP BY ALL
