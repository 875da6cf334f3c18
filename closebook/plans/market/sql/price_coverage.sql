-- uses: index_ticks
WITH held AS (
    SELECT DISTINCT coalesce(r.target, upper(b.currency)) AS symbol, date_utc
    FROM eod_balances b
    LEFT JOIN report_rules r ON r.kind = 'currency_alias' AND r.name = upper(b.currency)
    WHERE b.balance <> 0
), ticked AS (
    SELECT DISTINCT upper(symbol) AS symbol, tick_time::DATE AS date_utc, true AS covered
    FROM index_ticks
), days AS (
    SELECT symbol, count(*) AS held_days, count(*) - count(covered) AS uncovered_days
    FROM held LEFT JOIN ticked USING (symbol, date_utc) GROUP BY ALL
), spans AS (
    SELECT upper(symbol) AS symbol, min(tick_time) AS first_tick, max(tick_time) AS last_tick
    FROM index_ticks GROUP BY 1
)
SELECT symbol, first_tick, last_tick, coalesce(held_days, 0) AS held_days,
       coalesce(uncovered_days, 0) AS uncovered_days
FROM spans FULL JOIN days USING (symbol)
