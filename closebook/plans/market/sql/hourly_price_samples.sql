-- uses: index_ticks
SELECT symbol, date_trunc('hour', tick_time) AS hour_start,
       first(price ORDER BY tick_time, price) AS price
FROM index_ticks GROUP BY ALL
