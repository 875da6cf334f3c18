-- uses: daily_mark_table
SELECT b.date_utc, b.account, coalesce(r.target, upper(b.currency)) AS currency,
       coalesce(b.balance_type, '') AS balance_type, coalesce(c.source_table, '') AS source,
       b.as_of_utc, b.balance, b.balance::DOUBLE * coalesce(m.mark, 0) + 0 AS notional,
       split_part(b.account, '-', CASE WHEN b.account LIKE 'LEND-%' THEN 2 ELSE 1 END) AS endpoint
FROM eod_balances b
LEFT JOIN account_config c USING (account)
LEFT JOIN report_rules r ON r.kind = 'currency_alias' AND r.name = upper(b.currency)
LEFT JOIN daily_mark_table m
  ON m.mark_date = b.date_utc AND m.currency = coalesce(r.target, upper(b.currency))
WHERE b.balance <> 0
