-- uses: bank_cash_fallback, broker_cash_fallback
SELECT report_day, 'bank' AS kind, bank_account AS account, used_date, rollback_days
FROM bank_cash_fallback WHERE used_date < report_day
UNION
SELECT report_day, 'broker', account, used_date, rollback_days
FROM broker_cash_fallback WHERE used_date < report_day
