-- uses: report_days, both_books
WITH held AS (
    SELECT date_utc, account, currency, sum(balance) AS q FROM both_books GROUP BY ALL
), paired AS (
    SELECT report_day, account, currency, coalesce(a.q, 0) AS q0, coalesce(b.q, 0) AS q1
    FROM (SELECT date_utc + 1 AS report_day, account, currency, q FROM held) a
    FULL JOIN (SELECT date_utc AS report_day, account, currency, q FROM held) b
    USING (report_day, account, currency)
), marked AS (
    SELECT p.*, coalesce(a.mark, 0) AS m0, coalesce(b.mark, 0) AS m1
    FROM paired p
    LEFT JOIN daily_mark_table a ON a.mark_date = p.report_day - 1 AND a.currency = p.currency
    LEFT JOIN daily_mark_table b ON b.mark_date = p.report_day AND b.currency = p.currency
)
SELECT report_day, account, sum(q0 * m0) AS previous_value, sum(q1 * m1) AS value,
       sum(q0 * (m1 - m0)) AS price_effect, sum((q1 - q0) * m1) AS holding_effect
FROM marked
WHERE report_day IN (FROM report_days) AND report_day - 1 IN (FROM report_days)
GROUP BY ALL
