SELECT trade_date, trader, client, endpoint, account, symbol, product, amount
FROM trading_eod
WHERE entry_type = 'BALANCE' AND client IN (SELECT client FROM fills)
  AND account IN (SELECT account FROM account_config WHERE asset_label IS NOT NULL)
