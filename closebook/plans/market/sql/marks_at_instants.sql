-- uses: fills_in_utc, current_instruments
WITH asked AS (
    SELECT DISTINCT fill_time, endpoint, symbol, utc_time AS instant, symbol_exch
    FROM fills_in_utc JOIN current_instruments USING (endpoint, symbol)
    WHERE instrument_type IN ('SWAP', 'FUTURE')
), settlements AS (
    SELECT *, timezone('America/Chicago', timezone('UTC', tick_time)) AS wall_time
    FROM price_ticks
    WHERE feed = 'settlement' AND price IS NOT NULL AND wall_time::TIME BETWEEN '16:00' AND '23:00'
), routed AS (
    SELECT *, CASE WHEN endpoint <> 'MERF' THEN 'venue'
                   WHEN fill_time::TIME >= '15:55' AND fill_time::TIME < '16:05'
                        AND fill_time::DATE IN (SELECT wall_time::DATE FROM settlements) THEN 'settlement'
                   ELSE 'futures' END AS route
    FROM asked
), offers AS (
    SELECT fill_time, r.endpoint, r.symbol, price, tick_time, feed, -epoch_us(tick_time) AS merit
    FROM routed r JOIN settlements t
      ON route = feed AND upper(r.symbol) = upper(t.symbol) AND wall_time::DATE = fill_time::DATE
    UNION ALL
    SELECT fill_time, r.endpoint, r.symbol, price, tick_time, feed, epoch_us(tick_time)
    FROM routed r JOIN price_ticks t ON route = feed AND upper(r.symbol) = upper(t.symbol)
    WHERE feed = 'futures' AND tick_time BETWEEN instant - INTERVAL 65 MINUTE AND instant + INTERVAL 10 MINUTE
    UNION ALL
    SELECT fill_time, r.endpoint, r.symbol, price, tick_time, feed, epoch_us(tick_time)
    FROM routed r JOIN price_ticks t ON route = feed AND r.endpoint = t.endpoint AND symbol_exch = t.symbol
    WHERE feed = 'venue' AND tick_time BETWEEN instant - INTERVAL 6 MINUTE AND instant + INTERVAL 2 MINUTE
), best AS (
    SELECT * FROM offers WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fill_time, endpoint, symbol ORDER BY merit DESC, price DESC) = 1
)
SELECT fill_time, endpoint, symbol, instant, price, tick_time, feed
FROM asked LEFT JOIN best USING (fill_time, endpoint, symbol)
