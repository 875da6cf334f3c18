-- uses: report_days, futures_positions
SELECT report_day, max(eod_date) AS used_date, (report_day - max(eod_date))::INT AS rollback_days
FROM report_days LEFT JOIN futures_positions ON eod_date BETWEEN report_day - 6 AND report_day
GROUP BY report_day
