-- uses: snapshot_maps
SELECT q.account, q.exchange, q.snapshot_time, q.side, q.symbol, q.number AS quantity,
       max(v.number) FILTER (v.map_name = q.side || '_positions_notional') AS notional,
       max(v.number) FILTER (v.map_name = q.side || '_unrealized_pnls') AS unrealized_pnl,
       max(v.number) FILTER (v.map_name = 'mark_prices') AS mark_price,
       if(q.side = 'long', 1, -1) AS direction, q.snapshot, q.copy_no
FROM (SELECT *, split_part(map_name, '_', 1) AS side FROM snapshot_maps) q
JOIN snapshot_maps v USING (snapshot, symbol)
WHERE q.map_name IN ('long_positions', 'short_positions')
GROUP BY q.account, q.exchange, q.snapshot_time, q.side, q.symbol, q.number, q.snapshot, q.copy_no
