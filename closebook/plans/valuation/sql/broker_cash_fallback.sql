-- uses: report_days, broker_statement_load
SELECT report_day, account, statement_date AS used_date,
       (report_day - statement_date)::INT AS rollback_days, total_equity
FROM report_days JOIN broker_statement_load ON statement_date <= report_day
WHERE status = 'ok' AND isodow(statement_date) <= 5
QUALIFY row_number() OVER (PARTITION BY report_day, account ORDER BY statement_date DESC) = 1
