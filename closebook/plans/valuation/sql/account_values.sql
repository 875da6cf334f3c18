-- uses: report_days, both_books
SELECT d.report_day, c.account, c.nav_section, c.strategy, c.line_no,
       coalesce(fsum(b.notional), 0) AS value
FROM report_days d
JOIN account_config c ON true
LEFT JOIN both_books b ON b.date_utc = d.report_day AND b.account = c.account
GROUP BY ALL
