-- uses: index_ticks
SELECT symbol, date_trunc('hour', tick_time) AS hour_start,
       first(price ORDER BY tick_time, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY tick_time, price) AS close_price,
       count(*) AS tick_count
FROM (SELECT DISTINCT * FROM index_ticks) GROUP BY ALL
