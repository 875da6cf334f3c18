-- uses: both_books, bank_cash_fallback, broker_cash_fallback, fixed_cash
WITH cash AS (
    SELECT report_day, 'CASH' AS account, 'Balance' AS balance_type,
           coalesce(sum(notional), 0) AS amount
    FROM report_days LEFT JOIN bank_cash_fallback USING (report_day) GROUP BY ALL
    UNION ALL
    SELECT report_day, 'BROKER', 'Balance', coalesce(sum(total_equity), 0)
    FROM report_days LEFT JOIN broker_cash_fallback USING (report_day) GROUP BY ALL
    UNION ALL
    SELECT report_day, 'FIXED', '', amount FROM fixed_cash
), entries AS (
    SELECT * EXCLUDE (book) REPLACE (balance::DOUBLE AS balance) FROM both_books
    UNION ALL
    SELECT report_day, account, 'USD', balance_type, '', (report_day + 1)::TIMESTAMP, amount, amount
    FROM cash
), mapped AS (
    SELECT e.*, coalesce(c.account_type, 'UNKNOWN') AS account_type,
           coalesce(c.endpoint, split_part(e.account, '-', 1)) AS endpoint
    FROM entries e LEFT JOIN account_config c USING (account)
)
SELECT *, account_type || endpoint || account_type || currency AS reference_1,
       account_type || endpoint AS reference_2
FROM mapped
