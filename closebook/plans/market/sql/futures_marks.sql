WITH ticks AS (
    SELECT upper(symbol) AS symbol, price, tick_time, feed FROM price_ticks WHERE price IS NOT NULL
), hours AS (
    SELECT DISTINCT date_trunc('hour', tick_time) + to_hours(n) AS mark_time
    FROM ticks, range(-7, 3) r(n)
), settled AS (
    SELECT * FROM hours JOIN ticks ON tick_time BETWEEN mark_time AND mark_time + INTERVAL 7 HOUR
    WHERE feed = 'settlement' AND hour(timezone('America/Chicago', timezone('UTC', mark_time))) = 16
    QUALIFY row_number() OVER (PARTITION BY mark_time, symbol ORDER BY tick_time, price DESC) = 1
)
SELECT * FROM settled
UNION ALL
SELECT * FROM hours JOIN ticks
  ON tick_time BETWEEN mark_time - INTERVAL 65 MINUTE AND mark_time + INTERVAL 10 MINUTE
WHERE feed = 'futures' AND mark_time NOT IN (SELECT mark_time FROM settled)
QUALIFY row_number() OVER (PARTITION BY mark_time, symbol ORDER BY tick_time DESC, price DESC) = 1
