-- uses: report_days, broker_statement_load
WITH due AS (
    SELECT report_day, account, report_day - [3, 1, 1, 1, 1, 1, 2][isodow(report_day)] AS statement_date
    FROM report_days, (SELECT account, min(statement_date) AS first_date FROM broker_statement_load GROUP BY ALL)
    WHERE statement_date >= first_date
)
SELECT due.*, account || strftime(statement_date, '_%Y%m%d.CSV') AS expected_file,
       coalesce(received.status, 'missing') AS status
FROM due LEFT JOIN broker_statement_load received USING (account, statement_date)
WHERE received.status IS DISTINCT FROM 'ok'
