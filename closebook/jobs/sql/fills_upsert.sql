SELECT tid, account, symbol, side, trade_date, last_fill_quantity, last_fill_price, insert_time,
       feed = 'backfill' AS from_backfill, count(*) OVER (PARTITION BY tid) AS versions
FROM fills
QUALIFY row_number() OVER (
    PARTITION BY tid
    ORDER BY insert_time DESC, feed = 'backfill' DESC, last_fill_quantity DESC NULLS LAST,
             last_fill_price DESC NULLS LAST, side DESC NULLS LAST, account DESC, symbol DESC,
             trade_date DESC
) = 1
