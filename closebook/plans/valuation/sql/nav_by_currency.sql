-- uses: exchange_balance_summary
WITH typed AS (
    SELECT * REPLACE (
               if(balance < 0 AND balance_type = '', 'Margin Loan', balance_type) AS balance_type
           ), currency IN ('USD', 'USDT', 'USDC') AS usd_like
    FROM exchange_balance_summary
)
SELECT date_utc, 'detail' AS level, usd_like, currency, endpoint, source, balance_type,
       sum(balance) AS balance, sum(notional) AS notional
FROM typed GROUP BY ALL
UNION ALL
SELECT date_utc, 'currency', usd_like, currency, '', '', '', sum(balance), sum(notional)
FROM typed GROUP BY ALL
UNION ALL
SELECT date_utc, 'split', usd_like, '', '', '', '', NULL, sum(notional) FROM typed GROUP BY ALL
