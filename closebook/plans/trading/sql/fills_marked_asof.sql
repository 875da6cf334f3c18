-- uses: fills_in_utc, current_instruments, index_ticks
WITH priced AS (
    SELECT tid, feed, symbol_root AS coin, last_fill_price, utc_time, row_number() OVER () AS n
    FROM fills_in_utc LEFT JOIN current_instruments USING (endpoint, symbol)
    WHERE market = 'crypto' AND last_fill_price IS NOT NULL
)
SELECT tid, feed, coin, last_fill_price, price AS rate, tick_time AS rate_time,
       last_fill_price / price AS price_ratio
FROM priced LEFT JOIN index_ticks
  ON symbol = coin AND tick_time BETWEEN utc_time - INTERVAL 65 MINUTE AND utc_time
QUALIFY row_number() OVER (PARTITION BY n ORDER BY tick_time DESC, price DESC) = 1
