-- uses: checked_bank_changes
SELECT bank_account, currency, trade_date, count(*) AS change_count, (
           SELECT count(*) FROM bank_balances b
           WHERE b.bank_account = c.bank_account AND b.currency = c.currency
             AND b.trade_date = c.trade_date
       ) AS stored_count
FROM checked_bank_changes c WHERE error IS NULL
GROUP BY bank_account, currency, trade_date
