SELECT endpoint, upper(symbol) AS symbol,
       if(instrument_type IN ('SWAP', 'FUTURE'), 'derivative', 'spot') AS kind, symbol_exch,
       upper(exchange) AS exchange, instrument_type, expiration_time, is_active, contract_size,
       qty_multiplier, if(is_linear > 0, currency_position, currency_settlement) AS underlying
FROM instruments
WHERE symbol IS NOT NULL AND instrument_type IS NOT NULL
  AND (kind = 'spot' OR expiration_time >= (SELECT min(trade_date)::TIMESTAMP FROM trading_eod))
QUALIFY id = max(id) OVER (PARTITION BY endpoint, upper(symbol))
