-- uses: current_instruments, backtest_price_history
WITH holdings AS (
    SELECT trade_date, client, endpoint, symbol, sum(amount) / 1e9 AS quantity
    FROM trading_eod JOIN current_instruments USING (endpoint, symbol)
    WHERE entry_type = 'BALANCE' AND product = symbol_root
    GROUP BY ALL HAVING sum(amount) <> 0
), prices AS (
    SELECT trade_date, endpoint, symbol, mark_date, arg_min(closing_price, mark_id) AS price
    FROM backtest_price_history WHERE closing_price > 0 GROUP BY ALL
), changes AS (
    SELECT *, price - lag(price) OVER (PARTITION BY trade_date, endpoint, symbol ORDER BY mark_date) AS change
    FROM prices QUALIFY change IS NOT NULL
), daily AS (
    SELECT trade_date, client, mark_date, sum(quantity * change) AS pnl,
           sum(pnl) OVER (PARTITION BY trade_date, client ORDER BY mark_date) AS running
    FROM holdings JOIN changes USING (trade_date, endpoint, symbol) GROUP BY trade_date, client, mark_date
)
SELECT trade_date, client, count(*) AS day_count, sum(pnl) AS total_pnl, min(pnl) AS worst_day_pnl,
       max(greatest(peak, 0) - running) AS max_drawdown
FROM (SELECT *, max(running) OVER (PARTITION BY trade_date, client ORDER BY mark_date) AS peak FROM daily)
GROUP BY ALL
