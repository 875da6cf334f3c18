-- uses: daily_mark_table
WITH dated AS (
    SELECT *, try_strptime(trade_date, '%Y%m%d')::DATE AS balance_date
    FROM bank_balances WHERE regexp_full_match(trade_date, '[0-9]{8}')
)
SELECT id, balance_date, bank_account AS account, 'Cash' AS balance_type,
       upper(b.currency) AS currency, coalesce(b.balance, 0) AS balance,
       coalesce(b.balance::DOUBLE * m.mark, 0) AS notional, insert_time
FROM dated b
LEFT JOIN daily_mark_table m ON m.mark_date = b.balance_date AND m.currency = upper(b.currency)
WHERE balance_date IS NOT NULL
