-- uses: report_days
WITH last_entries AS (
    SELECT d.report_day, b.account, upper(b.currency) AS currency, b.balance_type, c.lender_code,
           b.balance, (b.date_utc + 1)::TIMESTAMP AS as_of
    FROM eod_balances b
    JOIN account_config c USING (account)
    JOIN report_days d ON b.date_utc < d.report_day
    WHERE b.balance_type <> 'Margin Loan'
      AND (b.account LIKE 'LEND-%' OR b.account LIKE '%Loan%') AND c.lender_code IS NOT NULL
      AND c.lender_code NOT IN (SELECT name FROM report_rules WHERE kind = 'denied_lender')
    QUALIFY row_number() OVER (
        PARTITION BY d.report_day, b.account, upper(b.currency), b.balance_type
        ORDER BY b.date_utc DESC, b.balance DESC NULLS LAST
    ) = 1
)
SELECT * FROM last_entries WHERE balance <> 0
