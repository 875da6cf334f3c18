-- uses: ohlc_daily_bars
SELECT symbol, t AS bar_count, sqrt(1 / (2 * t) * sum(
           ln(high_price / low_price) ^ 2 - (2 * ln(2) - 1) / t * ln(close_price / open_price) ^ 2
       )) AS volatility
FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS t FROM ohlc_daily_bars)
GROUP BY symbol, t
