-- uses: open_books, signed_fills
WITH contracts AS (
    SELECT * FROM instruments WHERE instrument_type IN ('SWAP', 'FUTURE') AND is_active = 1
    QUALIFY id = max(id) OVER (PARTITION BY endpoint, symbol)
), trading AS (
    SELECT trade_date, client, endpoint, account, symbol, count(DISTINCT tid) AS txn_count,
           sum(if(sells, 0, signed_quantity)) / 1e9 AS long_quantity,
           sum(if(sells, signed_quantity, 0)) / 1e9 AS short_quantity
    FROM signed_fills WHERE market = 'crypto' AND feed = 'backfill' GROUP BY ALL
), closes AS (
    SELECT mark_date AS trade_date, symbol, avg(price) AS closing_price
    FROM daily_marks WHERE source IN ('venue', 'settlement') GROUP BY ALL
)
SELECT trade_date, client, endpoint, account, symbol,
       coalesce(instrument_type, '') AS instrument_type, expiration_time AS expiry, txn_count,
       long_quantity, short_quantity, eod_position, pnl, fee, funding, closing_price,
       eod_position * coalesce(closing_price, 1) AS notional
FROM open_books
LEFT JOIN contracts USING (endpoint, symbol)
LEFT JOIN trading USING (trade_date, client, endpoint, account, symbol)
LEFT JOIN closes USING (trade_date, symbol)
WHERE expiration_time IS NULL OR expiration_time > trade_date::TIMESTAMP
