-- uses: backtest_symbols
SELECT trade_date, mark_id, if(instrument_type IN ('SWAP', 'FUTURE'), 'derivative', 'spot') AS kind,
       endpoint, symbol, mark_date, price AS closing_price
FROM backtest_symbols JOIN daily_marks USING (endpoint, symbol)
WHERE instrument_type IS NOT NULL AND source IN ('venue', 'settlement')
  AND mark_date BETWEEN DATE '2020-01-01' AND trade_date
