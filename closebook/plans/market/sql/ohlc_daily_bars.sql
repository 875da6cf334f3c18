-- uses: index_ticks
SELECT symbol, tick_time::DATE AS bar_date, first(price ORDER BY tick_time, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY tick_time, price) AS close_price, count(*) AS tick_count
FROM index_ticks GROUP BY ALL
