-- uses: smile_coefficients
WITH points AS (
    SELECT quote_date, delta_pct, quote_count, delta_pct / 100 - 0.5 AS x,
           epoch_us(expiration - quote_date::TIMESTAMP) / 86400e6 AS t,
           greatest(atm_iv + slope * x + curvature * x * x, 0) ** 2 * t AS w
    FROM smile_coefficients, unnest([10, 25, 50, 75, 90]) deltas(delta_pct)
), span_means AS (
    SELECT quote_date, delta_pct, a.t AS first_t, b.t AS last_t,
           sum(p.w * p.quote_count) / sum(p.quote_count) AS mean
    FROM points a
    JOIN points b USING (quote_date, delta_pct)
    JOIN points p USING (quote_date, delta_pct)
    WHERE p.t BETWEEN a.t AND b.t
    GROUP BY ALL
), evened AS (
    SELECT quote_date, delta_pct, t, max(least_mean) AS w
    FROM (
        SELECT quote_date, delta_pct, t, first_t, min(mean) AS least_mean
        FROM points JOIN span_means USING (quote_date, delta_pct)
        WHERE t BETWEEN first_t AND last_t
        GROUP BY ALL
    )
    GROUP BY ALL
), bracketed AS (
    SELECT quote_date, delta_pct, tenor_days, count(*)::INT AS expiry_count,
           max(t) FILTER (t <= tenor_days) AS t0, arg_max(w, t) FILTER (t <= tenor_days) AS w0,
           min(t) FILTER (t >= tenor_days) AS t1, arg_min(w, t) FILTER (t >= tenor_days) AS w1
    FROM evened, unnest([7, 14, 30, 60, 90, 180]) tenors(tenor_days)
    GROUP BY ALL
)
SELECT quote_date, delta_pct, tenor_days,
       sqrt(if(t0 < t1, (w0 + (w1 - w0) * (tenor_days - t0) / (t1 - t0)) / tenor_days,
               coalesce(w0 / t0, w1 / t1))) AS iv,
       t0 IS NULL OR t1 IS NULL AS extrapolated, expiry_count
FROM bracketed
