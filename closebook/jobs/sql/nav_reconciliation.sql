-- uses: ops_eod_balances, both_books
WITH renamed AS (
    SELECT o.date_utc, coalesce(
               if(balance > 0 OR lower(balance_type) = 'unrealized', asset_label, loan_label),
               o.account
           ) AS account, currency, balance_type, source, as_of_utc, balance, notional
    FROM ops_eod_balances o LEFT JOIN account_config USING (account)
), ledger AS (
    SELECT * FROM renamed WHERE account <> 'VAULT'
    UNION ALL
    SELECT * EXCLUDE (balance, notional), sum(balance), sum(notional)
    FROM renamed WHERE account = 'VAULT' GROUP BY ALL
)
SELECT l.*, CASE WHEN EXISTS (
           FROM both_books b
           WHERE b.date_utc = l.date_utc AND b.account = l.account AND b.currency = l.currency
             AND b.balance_type = l.balance_type AND b.source = l.source AND b.balance = l.balance
             AND b.as_of_utc IS NOT DISTINCT FROM l.as_of_utc
       ) THEN 'included' ELSE 'ignored' END AS status
FROM ledger l
