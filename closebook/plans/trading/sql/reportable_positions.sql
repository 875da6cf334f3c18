-- uses: nano_positions
WITH traded AS (SELECT DISTINCT trade_date, client, account FROM fills WHERE market = 'crypto')
SELECT * FROM nano_positions p
WHERE starts_with(client, 'CC_T')
  AND EXISTS (FROM traded t WHERE t.trade_date = p.trade_date AND t.client = p.client)
  AND (EXISTS (FROM traded t WHERE t.trade_date = p.trade_date AND t.account = p.account)
       OR EXISTS (FROM eod_balances b WHERE b.date_utc = p.trade_date AND b.account = p.account)
       OR account IN (SELECT name FROM report_rules WHERE kind = 'extra_account'))
