-- uses: hourly_price_samples
WITH moves AS (
    SELECT c.symbol, ln(c.price / lag(c.price) OVER hours) AS y,
           ln(b.price / lag(b.price) OVER hours) AS x
    FROM hourly_price_samples c JOIN hourly_price_samples b USING (hour_start)
    WHERE c.symbol <> 'BTC' AND b.symbol = 'BTC'
    WINDOW hours AS (PARTITION BY c.symbol ORDER BY hour_start)
)
SELECT symbol, count(*) AS pair_count, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
       if(count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r_squared
FROM moves WHERE x IS NOT NULL GROUP BY symbol HAVING count(*) >= 3 AND count(DISTINCT x) > 1
