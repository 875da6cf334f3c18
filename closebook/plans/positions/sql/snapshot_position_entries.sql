-- uses: side_entries
SELECT upper(account) AS account, upper(exchange) AS exchange, snapshot_time, side, symbol,
       quantity, notional, unrealized_pnl, mark_price
FROM side_entries
