-- uses: report_days
SELECT report_day, coalesce(sum(amount), 0) AS amount
FROM report_days
LEFT JOIN report_rules ON kind = 'fixed_cash' AND report_day BETWEEN start_date AND end_date
GROUP BY ALL
