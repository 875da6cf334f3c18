-- uses: reportable_positions
SELECT trade_date, client, symbol, list(product ORDER BY product) AS products,
       list(units ORDER BY product) AS positions
FROM (
    SELECT trade_date, client, symbol, product, sum(nano) / 1e9 AS units
    FROM reportable_positions GROUP BY ALL
)
GROUP BY ALL
