-- uses: report_days, bank_positions
WITH used AS (
    SELECT report_day, account, max(balance_date) AS used_date
    FROM report_days JOIN bank_positions ON balance_date <= report_day
    GROUP BY ALL
), summed AS (
    SELECT report_day, u.account AS bank_account, currency, used_date,
           (report_day - used_date)::INT AS rollback_days, sum(balance) AS balance
    FROM used u JOIN bank_positions b ON b.account = u.account AND b.balance_date = u.used_date
    GROUP BY ALL
)
SELECT s.*, s.balance::DOUBLE * if(s.currency = 'USD', 1, coalesce(m.mark, 0)) AS notional
FROM summed s LEFT JOIN daily_mark_table m ON m.mark_date = s.report_day AND m.currency = s.currency
