-- uses: polled_balances
WITH ledger AS (
    SELECT date_utc AS report_day, account, upper(currency) AS currency,
           sum(balance) AS ledger_balance
    FROM eod_balances WHERE balance <> 0 AND account IN (SELECT account FROM balance_feeds)
    GROUP BY 1, 2, 3
), feeds AS (
    SELECT report_day, account, currency, sum(balance) AS feed_balance
    FROM polled_balances WHERE instant = 'midnight' GROUP BY ALL
)
SELECT report_day, account, currency, ledger_balance, feed_balance,
       CASE WHEN feed_balance IS NULL THEN 'ledger_only'
            WHEN ledger_balance IS NULL THEN 'feed_only'
            WHEN abs(ledger_balance - feed_balance) < 0.000001 THEN 'match'
            ELSE 'break' END AS status
FROM ledger FULL JOIN feeds USING (report_day, account, currency)
