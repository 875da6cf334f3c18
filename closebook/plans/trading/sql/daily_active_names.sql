WITH seen AS (
    SELECT trade_date AS report_day, 'client' AS kind, client AS name, feed, false AS in_ledger
    FROM fills WHERE market = 'crypto' AND client IS NOT NULL
    UNION ALL
    SELECT trade_date, 'account', account, feed, false FROM fills WHERE market = 'crypto'
    UNION ALL
    SELECT date_utc, 'account', account, NULL, true FROM eod_balances
)
SELECT report_day, kind, name, count(*) FILTER (feed = 'live') > 0 AS in_live,
       count(*) FILTER (feed = 'backfill') > 0 AS in_backfill, bool_or(in_ledger) AS in_ledger
FROM seen GROUP BY report_day, kind, name
