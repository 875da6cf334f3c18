WITH newest AS (
    SELECT tid, feed, last_fill_price AS price, last_fill_quantity AS quantity FROM fills
    QUALIFY row_number() OVER (
        PARTITION BY tid, feed
        ORDER BY insert_time DESC, price DESC NULLS LAST, quantity DESC NULLS LAST
    ) = 1
)
SELECT tid, l.price AS live_price, b.price AS backfill_price, l.quantity AS live_quantity,
       b.quantity AS backfill_quantity,
       l.price IS DISTINCT FROM b.price OR l.quantity IS DISTINCT FROM b.quantity AS corrected
FROM newest l JOIN newest b USING (tid) WHERE l.feed = 'live' AND b.feed = 'backfill'
