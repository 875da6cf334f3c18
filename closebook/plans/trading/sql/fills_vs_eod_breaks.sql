-- uses: current_instruments, signed_fills
WITH held AS (
    SELECT trade_date, client, endpoint, account, symbol, coalesce(sum(amount), 0) AS nano
    FROM trading_eod JOIN current_instruments USING (endpoint, symbol)
    WHERE entry_type = 'BALANCE' AND product = symbol_root GROUP BY ALL
), trades AS (
    SELECT DISTINCT trade_date, client, endpoint, account, symbol, tid, market, side,
           last_fill_quantity, signed_quantity * if(market = 'futures', 1000000000, 1) AS nano
    FROM signed_fills
), compared AS (
    SELECT trade_date, client, endpoint, account, symbol, held.nano - earlier.nano AS moved,
           coalesce(sum(trades.nano), 0) AS traded
    FROM held
    JOIN (SELECT * REPLACE (trade_date + 1 AS trade_date) FROM held) earlier
      USING (trade_date, client, endpoint, account, symbol)
    LEFT JOIN trades USING (trade_date, client, endpoint, account, symbol)
    GROUP BY ALL
)
SELECT * REPLACE (c.moved / 1e9 AS moved, c.traded / 1e9 AS traded),
       (c.moved - c.traded) / 1e9 AS unexplained
FROM compared c WHERE c.moved <> c.traded
