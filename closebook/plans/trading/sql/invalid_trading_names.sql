-- uses: nano_positions
SELECT trade_date, 'client' AS kind, client AS name, count(*) AS position_count
FROM nano_positions ANTI JOIN (FROM fills WHERE market = 'crypto') USING (trade_date, client)
GROUP BY ALL
UNION ALL
SELECT trade_date, 'account', account, count(*)
FROM nano_positions ANTI JOIN (FROM fills WHERE market = 'crypto') USING (trade_date, account)
GROUP BY ALL
