-- uses: daily_mark_table
SELECT b.date_utc, c.loan_label AS account, upper(b.currency) AS currency, b.balance_type,
       coalesce(c.source_table, '') AS source, b.as_of_utc, b.balance,
       b.balance::DOUBLE * coalesce(m.mark, 0) + 0 AS notional
FROM eod_balances b
JOIN account_config c USING (account)
LEFT JOIN daily_mark_table m ON m.mark_date = b.date_utc AND m.currency = upper(b.currency)
WHERE b.balance <> 0 AND upper(b.currency) NOT LIKE '%SWAP%'
  AND lower(b.balance_type) <> 'unrealized' AND c.loan_label IS NOT NULL
  AND (c.split_rule IS DISTINCT FROM 'by_type' OR lower(b.balance_type) = 'margin loan')
  AND (c.split_rule IS DISTINCT FROM 'by_sign' OR b.balance < 0)
