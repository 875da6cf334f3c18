WITH ticks AS (
    SELECT DISTINCT feed, coalesce(endpoint, '') AS endpoint,
           if(feed = 'futures', upper(symbol), symbol) AS symbol, tick_time
    FROM price_ticks
    WHERE feed IN ('index', 'venue', 'futures') AND price > 0
), waits AS (
    SELECT *,
           lead(tick_time) OVER (PARTITION BY feed, endpoint, symbol ORDER BY tick_time) AS gap_end,
           epoch_us(coalesce(gap_end, max(tick_time) OVER ())) - epoch_us(tick_time) AS micros
    FROM ticks
), runs AS (
    SELECT *, count(*) FILTER (micros > 3900000000) OVER (
        PARTITION BY feed, endpoint, symbol ORDER BY tick_time DESC
    ) AS run
    FROM waits
)
SELECT feed, endpoint, symbol, tick_time AS gap_start, gap_end, micros / 1e6 AS gap_seconds,
       min(tick_time) OVER whole_run AS run_start, count(*) OVER whole_run AS run_ticks
FROM runs
WINDOW whole_run AS (PARTITION BY feed, endpoint, symbol, run)
QUALIFY micros > 3900000000
