-- uses: checked_bank_changes
SELECT id, bank_account, currency, trade_date, balance, source
FROM bank_balances
ANTI JOIN (FROM checked_bank_changes WHERE op = 'D') USING (bank_account, currency, trade_date)
