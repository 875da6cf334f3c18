-- uses: nano_positions
WITH traded AS (SELECT DISTINCT trade_date, client, account FROM fills WHERE market = 'crypto')
SELECT trade_date, client, symbol, sum(if(product = 'LINK', nano, 0)) / 1e9 AS link,
       sum(if(product = 'ZLINK', nano, 0)) / 1e9 AS zlink,
       sum(if(product = 'USD', nano, 0)) / 1e9 AS usd,
       sum(if(product = 'USDT', nano, 0)) / 1e9 AS usdt,
       sum(sum(if(product IN ('LINK', 'ZLINK'), nano, 0))) OVER (PARTITION BY trade_date, client)
           / 1e9 AS client_net
FROM nano_positions p
WHERE upper(symbol) LIKE '%LINK%'
  AND EXISTS (FROM traded t WHERE t.trade_date = p.trade_date AND t.client = p.client)
  AND EXISTS (FROM traded t WHERE t.trade_date = p.trade_date AND t.account = p.account)
GROUP BY trade_date, client, symbol
