-- uses: exchange_balance_summary, ops_eod_balances, polled_balances
WITH shared AS (
    SELECT balance_date AS report_day, 'CASH' AS endpoint, balance_type, notional
    FROM bank_positions WHERE balance_date IN (FROM report_days)
    UNION ALL
    SELECT date_utc, endpoint, balance_type, notional
    FROM exchange_balance_summary WHERE account = 'BROKER'
), views AS (
    SELECT 'report' AS view_name, date_utc AS report_day, endpoint, balance_type, notional
    FROM exchange_balance_summary
    UNION ALL
    SELECT 'ledger', date_utc, endpoint, balance_type, notional FROM ops_eod_balances
    UNION ALL
    SELECT 'recomputed', date_utc, split_part(account, '-', if(account LIKE 'LEND-%', 2, 1)),
           balance_type, notional
    FROM both_books
    UNION ALL
    SELECT 'feeds', report_day, endpoint, balance_type, balance::DOUBLE * coalesce(mark, 0)
    FROM polled_balances p
    LEFT JOIN daily_mark_table m ON m.mark_date = p.report_day AND m.currency = p.currency
    WHERE instant = 'midnight'
    UNION ALL
    SELECT unnest(['ledger', 'recomputed', 'feeds']), * FROM shared
), levels AS (
    SELECT *, false AS is_total FROM views
    UNION ALL
    SELECT * REPLACE ('' AS endpoint), true FROM views
)
SELECT report_day, view_name, is_total, endpoint,
       sum(if(lower(balance_type) = 'unrealized', 0, greatest(notional, 0))) AS assets,
       sum(if(lower(balance_type) = 'unrealized', 0, least(notional, 0))) AS loans,
       sum(if(lower(balance_type) = 'unrealized', notional, 0)) AS unrealized,
       sum(notional) AS notional
FROM levels GROUP BY ALL
