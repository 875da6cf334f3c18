WITH current AS (
    SELECT *, coalesce(side = 'S', false) AS sells, if(market = 'crypto', 1e9, 1) AS unit
    FROM fills
    QUALIFY row_number() OVER (
        PARTITION BY tid
        ORDER BY insert_time DESC, feed = 'backfill' DESC, last_fill_quantity DESC NULLS LAST,
                 last_fill_price DESC NULLS LAST, side DESC NULLS LAST, account DESC, symbol DESC,
                 trade_date DESC, fill_time DESC, market DESC
    ) = 1
), lots AS (
    SELECT market, account, symbol, trade_date, sells, unit, last_fill_price AS price,
           sum(last_fill_quantity) OVER (
               PARTITION BY market, account, symbol, sells ORDER BY trade_date, fill_time, tid
           ) AS high, high - last_fill_quantity AS low
    FROM current WHERE last_fill_quantity > 0 AND last_fill_price IS NOT NULL
), matches AS (
    SELECT market, account, symbol, greatest(b.trade_date, s.trade_date) AS trade_date,
           (least(b.high, s.high) - greatest(b.low, s.low)) / b.unit AS quantity, s.price - b.price AS gain
    FROM lots b JOIN lots s USING (market, account, symbol)
    WHERE s.sells AND NOT b.sells AND b.low < s.high AND s.low < b.high
), closings AS (
    SELECT market, account, symbol, trade_date, sum(quantity) AS quantity, sum(quantity * gain) AS pnl
    FROM matches GROUP BY ALL
), days AS (
    SELECT DISTINCT market, account, symbol, trade_date,
           least(max(if(sells, high, 0)) OVER so_far, max(if(sells, 0, high)) OVER so_far) AS closed
    FROM lots WINDOW so_far AS (PARTITION BY market, account, symbol ORDER BY trade_date)
), open_lots AS (
    SELECT market, account, symbol, days.trade_date, price,
           if(sells, -1, 1) * greatest(high - greatest(low, closed), 0) / unit AS rest
    FROM days JOIN lots USING (market, account, symbol) WHERE lots.trade_date <= days.trade_date
)
SELECT market, account, symbol, trade_date, coalesce(any_value(quantity), 0) AS closed_quantity,
       coalesce(any_value(pnl), 0) AS realized_pnl, sum(rest) AS position, sum(rest * price) AS open_cost
FROM open_lots LEFT JOIN closings USING (market, account, symbol, trade_date)
GROUP BY ALL
