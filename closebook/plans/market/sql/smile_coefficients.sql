WITH quotes AS (
    SELECT tick_time::DATE AS quote_date, expiration, delta, delta - 0.5 AS x, mark_iv AS y
    FROM price_ticks
    WHERE feed = 'option' AND mark_iv IS NOT NULL AND delta BETWEEN 0.04 AND 0.96
      AND expiration::DATE - tick_time::DATE >= 3
), residuals AS (
    SELECT *, x * x - regr_slope(x * x, x) OVER (PARTITION BY quote_date, expiration) * x AS bend
    FROM quotes
), curved AS (
    SELECT *, regr_slope(y, bend) OVER (PARTITION BY quote_date, expiration) AS curvature
    FROM residuals
)
SELECT quote_date, expiration, count(*) AS quote_count,
       regr_intercept(y - curvature * x * x, x) AS atm_iv,
       regr_slope(y - curvature * x * x, x) AS slope, any_value(curvature) AS curvature
FROM curved
GROUP BY quote_date, expiration
HAVING count(DISTINCT delta) >= 5 AND min(delta) < 0.4 AND max(delta) > 0.6
