SELECT DISTINCT trade_date, i.endpoint, symbol, symbol_exch, instrument_type, qty_multiplier,
       currency_position, currency_quote, expiration_time
FROM trading_eod JOIN instruments i USING (symbol)
WHERE is_active = 1 AND (expiration_time IS NULL OR expiration_time > trade_date::TIMESTAMP)
