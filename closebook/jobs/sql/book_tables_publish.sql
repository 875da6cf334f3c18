WITH both_tables AS (
    SELECT trade_date, client, account, endpoint, symbol, 1 AS is_fill,
           abs(last_fill_quantity * last_fill_price) / if(market = 'crypto', 1e9, 1) AS traded,
           0 AS nano_fee
    FROM fills
    UNION ALL
    SELECT trade_date, client, account, endpoint, symbol, 0, 0, if(entry_type = 'FEE', amount, 0)
    FROM trading_eod
), book_days AS (
    SELECT trade_date, client, account, endpoint, symbol,
           sum(is_fill)::BIGINT AS fill_count, sum(1 - is_fill)::BIGINT AS entry_count,
           coalesce(sum(traded), 0) AS turnover, coalesce(sum(nano_fee), 0)::DOUBLE / 1e9 AS fee
    FROM both_tables
    GROUP BY ALL
)
SELECT *, -fee / nullif(turnover, 0) AS fee_rate FROM book_days
