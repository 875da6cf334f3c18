-- uses: signed_fills
SELECT account, trade_date, symbol, sum(if(sells, 0, signed_quantity)) / 1e9 AS long_quantity,
       sum(if(sells, signed_quantity, 0)) / 1e9 AS short_quantity,
       sum(signed_quantity) / 1e9 AS quantity, sum(signed_cost) / 1e9 AS notional,
       notional / quantity AS average_price
FROM signed_fills WHERE market = 'crypto'
GROUP BY account, trade_date, symbol HAVING sum(signed_quantity) <> 0
