-- uses: current_instruments
WITH settled AS (
    SELECT DISTINCT mark_date AS day FROM daily_marks WHERE source = 'settlement'
), cut AS (
    SELECT f.tid, f.account, f.symbol, i.expiration_time::DATE AS expiry,
           f.fill_time::DATE + (f.fill_time::TIME > TIME '16:00')::INT AS cut_day
    FROM fills f LEFT JOIN current_instruments i USING (endpoint, symbol)
    WHERE f.market = 'futures'
), every_day AS (
    SELECT unnest(generate_series(min(day) - 14, max(day) + 14, INTERVAL 1 DAY))::DATE AS day
    FROM (FROM settled UNION SELECT cut_day FROM cut UNION SELECT expiry FROM cut)
), open_days AS (
    FROM settled
    UNION
    SELECT day FROM every_day, (SELECT min(day) AS first_day, max(day) AS last_day FROM settled)
    WHERE isodow(day) < 6 AND (day BETWEEN first_day AND last_day) IS NOT TRUE
), valued AS (
    SELECT *, (SELECT min(day) FROM open_days WHERE day >= cut_day) AS value_date FROM cut
)
SELECT tid, account, symbol, cut_day, value_date,
       (SELECT max(day) FROM open_days WHERE day < value_date) AS previous_day,
       (SELECT min(day) FROM open_days WHERE day > value_date) AS next_day,
       CASE WHEN expiry IS NOT NULL THEN (
           SELECT count(*)::INT FROM open_days WHERE day > value_date AND day <= expiry
       ) END AS business_days_left
FROM valued
