SELECT tid, feed, account, symbol, trade_date, last_fill_quantity, last_fill_price
FROM fills
WHERE feed = 'live'
   OR (feed = 'backfill' AND tid NOT IN (SELECT tid FROM fills WHERE feed = 'live'))
