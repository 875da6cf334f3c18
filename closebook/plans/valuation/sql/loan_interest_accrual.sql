-- uses: report_days, daily_mark_table
WITH loans AS (
    SELECT account, unnest(loan_terms) FROM account_config
), accrual AS (
    SELECT report_day, account, token, (report_day - first_day + 1)::INT AS interest_days,
           interest_days * rate / basis * principal - coalesce(interest_paid, 0) AS accrued,
           principal
    FROM loans JOIN report_days ON report_day >= first_day
    WHERE principal IS NOT NULL AND rate IS NOT NULL AND basis > 0
)
SELECT a.* EXCLUDE (principal), principal * coalesce(mark, 0) AS principal_value,
       accrued * coalesce(mark, 0) AS accrued_value
FROM accrual a LEFT JOIN daily_mark_table m ON m.mark_date = a.report_day AND m.currency = a.token
