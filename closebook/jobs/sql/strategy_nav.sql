-- uses: strategy_account_lines, loan_interest_accrual
WITH gross AS (
    SELECT report_day, strategy, sum(value) AS gross FROM strategy_account_lines GROUP BY ALL
), debts AS (
    SELECT report_day, strategy, sum(principal_value) AS principal, sum(accrued_value) AS interest
    FROM loan_interest_accrual JOIN account_config USING (account)
    GROUP BY ALL
), nets AS (
    SELECT report_day, strategy, gross, 0 - coalesce(principal, 0) AS less_principal,
           0 - coalesce(interest, 0) AS less_interest, gross + less_principal + less_interest AS net
    FROM gross LEFT JOIN debts USING (report_day, strategy)
)
SELECT n.*, p.net AS previous_net, n.net - p.net AS delta
FROM nets n LEFT JOIN nets p ON p.strategy = n.strategy AND p.report_day = n.report_day - 1
