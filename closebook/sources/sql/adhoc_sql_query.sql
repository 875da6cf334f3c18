-- uses: current_instruments
WITH closes AS (
    SELECT mark_date AS trade_date, endpoint, symbol, first(price ORDER BY mark_id) AS price
    FROM daily_marks WHERE source = 'venue' GROUP BY ALL
), activity AS (
    SELECT trade_date, endpoint, symbol, true AS is_fill, last_fill_quantity / 1e9 * price AS value
    FROM fills LEFT JOIN closes USING (trade_date, endpoint, symbol) WHERE market = 'crypto'
    UNION ALL
    SELECT trade_date, endpoint, symbol, false, NULL
    FROM trading_eod WHERE entry_type = 'BALANCE' AND amount <> 0
)
SELECT trade_date, endpoint, count(*) FILTER (is_fill) AS fill_count,
       coalesce(sum(value), 0) AS turnover, count(*) FILTER (NOT is_fill) AS open_entries, (
           SELECT count(*) FROM eod_balances
           WHERE date_utc = trade_date AND split_part(account, '-', 1) = endpoint
       ) AS ledger_rows
FROM activity JOIN current_instruments USING (endpoint, symbol)
WHERE instrument_type IN ('SWAP', 'FUTURE') AND trade_date >= DATE '2020-01-01'
GROUP BY trade_date, endpoint
