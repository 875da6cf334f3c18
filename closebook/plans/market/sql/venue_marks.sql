WITH latest AS (
    SELECT date_trunc('hour', tick_time + INTERVAL 30 MINUTE) AS mark_time, endpoint,
           symbol AS symbol_exch, price, tick_time
    FROM price_ticks
    WHERE feed = 'venue' AND endpoint IS NOT NULL AND price IS NOT NULL
      AND tick_time BETWEEN mark_time - INTERVAL 6 MINUTE AND mark_time + INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY mark_time, endpoint, symbol ORDER BY tick_time DESC, price DESC
    ) = 1
), contracts AS (
    SELECT * FROM instruments WHERE instrument_type IN ('SWAP', 'FUTURE')
    QUALIFY id = max(id) OVER (PARTITION BY endpoint, symbol_exch)
)
SELECT mark_time, endpoint, symbol_exch, symbol, price, tick_time
FROM latest LEFT JOIN contracts USING (endpoint, symbol_exch)
