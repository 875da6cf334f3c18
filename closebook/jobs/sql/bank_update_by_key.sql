-- uses: checked_bank_changes
SELECT b.id, bank_account, currency, trade_date, if(c.op IS NULL, b.balance, c.balance) AS balance,
       if(c.op IS NULL, b.source, c.source) AS source, c.op IS NOT NULL AS updated
FROM bank_balances b
LEFT JOIN (FROM checked_bank_changes WHERE op = 'U') c USING (bank_account, currency, trade_date)
QUALIFY row_number() OVER (
    PARTITION BY b.id ORDER BY c.arrived_at DESC, c.file_name DESC, c.line_no DESC
) = 1
