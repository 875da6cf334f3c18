SELECT trade_date, feed, market, count(*) AS row_count, count(DISTINCT tid) AS trade_count,
       count(liquidity_flag) FILTER (feed = 'live') AS flagged_count,
       coalesce(sum(last_fill_quantity), 0)::DECIMAL(38, 0) AS quantity_sum
FROM fills WHERE feed IN ('live', 'backfill') GROUP BY trade_date, feed, market
