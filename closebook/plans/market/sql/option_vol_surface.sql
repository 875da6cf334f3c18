SELECT time_bucket(INTERVAL 15 MINUTE, tick_time + INTERVAL 60 SECOND) AS surface_time, symbol,
       tick_time, strike, delta, (expiration::DATE - surface_time::DATE)::INT AS days_to_expiry,
       mark_iv
FROM price_ticks
WHERE feed = 'option' AND tick_time <= surface_time AND delta >= 0.04 AND strike <= 60000
  AND days_to_expiry >= 3
QUALIFY tick_time = max(tick_time) OVER (PARTITION BY surface_time, symbol)
