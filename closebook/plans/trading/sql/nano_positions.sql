SELECT trade_date, client, endpoint, account, symbol, product, sum(amount) AS nano
FROM trading_eod WHERE entry_type = 'BALANCE' GROUP BY ALL HAVING sum(amount) <> 0
