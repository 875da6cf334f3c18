SELECT trade_date, client, endpoint, account, symbol,
       coalesce(max(product) FILTER (entry_type = 'BALANCE'), '') AS position_currency,
       coalesce(max(product) FILTER (entry_type = 'PNL'), '') AS pnl_currency,
       sum(amount) FILTER (entry_type = 'BALANCE') / 1e9 AS eod_position,
       coalesce(sum(amount) FILTER (entry_type = 'PNL'), 0) / 1e9 AS pnl,
       coalesce(sum(amount) FILTER (entry_type = 'FEE'), 0) / 1e9 AS fee,
       coalesce(sum(amount) FILTER (entry_type = 'FUNDING'), 0) / 1e9 AS funding,
       coalesce(sum(amount) FILTER (entry_type = 'DELTA_OFFSET'), 0) / 1e9 AS delta_offset,
       coalesce(sum(amount) FILTER (entry_type = 'QUANTITYxPRICE'), 0) / 1e9 AS quantity_by_price,
       coalesce(sum(amount) FILTER (entry_type = 'QUANTITY/PRICE'), 0) / 1e9 AS quantity_over_price
FROM trading_eod
GROUP BY trade_date, client, endpoint, account, symbol
HAVING abs(sum(amount) FILTER (entry_type = 'BALANCE')) > 10
