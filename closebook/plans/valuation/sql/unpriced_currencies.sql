-- uses: both_books
SELECT b.date_utc, b.book, b.currency, if(m.mark IS NULL, 'missing', 'zero') AS reason,
       count(DISTINCT b.account) AS account_count, sum(b.balance) AS balance
FROM both_books b
LEFT JOIN daily_mark_table m ON m.mark_date = b.date_utc AND m.currency = b.currency
WHERE m.mark IS NULL OR m.mark = 0
GROUP BY ALL
