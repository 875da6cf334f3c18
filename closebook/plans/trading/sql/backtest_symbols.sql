-- uses: current_instruments
WITH held AS (
    SELECT trade_date, endpoint, symbol FROM trading_eod WHERE entry_type = 'BALANCE'
    GROUP BY trade_date, endpoint, symbol HAVING sum(amount) <> 0
)
SELECT trade_date, endpoint, symbol, id AS instrument_id, exchange, symbol_exch, symbol_root,
       instrument_type, expiration_time, is_linear, is_active, contract_size, tick_size,
       qty_multiplier
FROM held LEFT JOIN current_instruments USING (endpoint, symbol)
WHERE expiration_time IS NULL OR expiration_time > trade_date::TIMESTAMP
