-- uses: signed_fills
SELECT market, account, symbol, sum(signed_quantity) / if(market = 'crypto', 1e9, 1) AS position,
       sum(signed_cost) / if(market = 'crypto', 1e9, 1) AS entry_cost, count(*) AS fill_count,
       max(fill_time) AS last_fill_time
FROM signed_fills GROUP BY market, account, symbol
