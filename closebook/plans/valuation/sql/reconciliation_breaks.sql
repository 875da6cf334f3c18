-- uses: nav_reconciliation, report_only_entries
SELECT date_utc, currency, 'ledger' AS side, account, balance
FROM nav_reconciliation WHERE status = 'ignored'
UNION ALL
SELECT e.date_utc, coalesce(r.target, e.currency), 'report', e.account, e.balance
FROM report_only_entries e
LEFT JOIN report_rules r ON e.book = 'loan' AND r.kind = 'currency_alias' AND r.name = e.currency
