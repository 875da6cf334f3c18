-- uses: daily_mark_table
WITH kept AS (
    SELECT b.date_utc, c.asset_label AS account, coalesce(r.target, upper(b.currency)) AS currency,
           coalesce(b.balance_type, '') AS balance_type, coalesce(c.source_table, '') AS source,
           b.as_of_utc, b.balance, coalesce(c.split_rule, '') AS split_rule
    FROM eod_balances b
    JOIN account_config c USING (account)
    LEFT JOIN report_rules r ON r.kind = 'currency_alias' AND r.name = upper(b.currency)
    WHERE b.balance <> 0 AND b.seconds_from_00utc <= 79259
      AND upper(b.currency) NOT LIKE '%SWAP%' AND c.asset_label IS NOT NULL
), valued AS (
    SELECT k.* EXCLUDE (split_rule), k.balance::DOUBLE * coalesce(m.mark, 0) + 0 AS notional
    FROM kept k LEFT JOIN daily_mark_table m ON m.mark_date = k.date_utc AND m.currency = k.currency
    WHERE NOT (split_rule = 'by_type' AND lower(balance_type) IN ('margin loan', 'unrealized'))
      AND NOT (split_rule = 'no_wallet' AND lower(balance_type) IN ('wallet', 'borrow_token'))
      AND NOT (split_rule = 'by_sign' AND balance < 0 AND lower(balance_type) <> 'unrealized')
)
SELECT * FROM valued WHERE account <> 'VAULT'
UNION ALL
SELECT date_utc, account, currency, balance_type, source, as_of_utc, sum(balance), sum(notional)
FROM valued WHERE account = 'VAULT' GROUP BY ALL
