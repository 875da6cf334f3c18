SELECT feed, coalesce(endpoint, '') AS endpoint, symbol,
       time_bucket(INTERVAL 15 MINUTE, tick_time) AS bucket_start,
       first(price ORDER BY tick_time, price) AS open_price,
       last(price ORDER BY tick_time, price) AS close_price, max(price) AS max_price,
       avg(price) AS avg_price
FROM price_ticks WHERE feed IN ('index', 'venue', 'futures') AND price > 0 GROUP BY 1, 2, 3, 4
