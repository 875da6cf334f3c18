-- uses: nav_reconciliation
SELECT * FROM both_books b
WHERE NOT EXISTS (
    FROM nav_reconciliation l
    WHERE l.date_utc = b.date_utc AND l.account = b.account AND l.currency = b.currency
      AND l.balance_type = b.balance_type AND l.source = b.source AND l.balance = b.balance
      AND l.as_of_utc IS NOT DISTINCT FROM b.as_of_utc
)
