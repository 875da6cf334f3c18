-- uses: signed_fills
SELECT client, trade_date, symbol, sum(signed_quantity) / 1e9 AS quantity,
       sum(signed_cost) / 1e9 AS notional, if(quantity = 0, 0, notional / quantity) AS average_price
FROM signed_fills WHERE market = 'crypto' AND client IS NOT NULL
GROUP BY client, trade_date, symbol
