-- uses: hourly_price_samples
SELECT hour_start, b.price AS btc, e.price AS eth, s.price AS sol
FROM hourly_price_samples b
JOIN hourly_price_samples e USING (hour_start)
JOIN hourly_price_samples s USING (hour_start)
WHERE b.symbol = 'BTC' AND e.symbol = 'ETH' AND s.symbol = 'SOL'
