-- uses: current_instruments
WITH held AS (
    SELECT trade_date, endpoint, account, symbol, sum(amount) AS nano
    FROM trading_eod WHERE entry_type = 'BALANCE' GROUP BY ALL HAVING sum(amount) <> 0
)
SELECT trade_date, endpoint, account, symbol,
       CASE WHEN instrument_type IS NULL THEN 'unknown'
            WHEN instrument_type IN ('SWAP', 'FUTURE') THEN 'derivative' ELSE 'spot' END AS kind,
       nano / nullif(qty_multiplier, 0) AS position, instrument_type, expiration_time, is_linear,
       coalesce(nullif(currency_position, ''), currency_settlement) AS underlying
FROM held LEFT JOIN current_instruments USING (endpoint, symbol)
WHERE expiration_time IS NULL OR expiration_time > trade_date::TIMESTAMP
