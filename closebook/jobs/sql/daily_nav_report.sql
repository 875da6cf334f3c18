-- uses: account_values, bank_cash_fallback, broker_cash_fallback, fixed_cash, strategy_nav
WITH lines AS (
    SELECT report_day, nav_section AS section, account AS label, value
    FROM account_values WHERE nav_section IN ('exchange', 'other', 'loan')
    UNION ALL
    SELECT report_day, 'bank', bank_account, fsum(notional) FROM bank_cash_fallback GROUP BY ALL
    UNION ALL
    SELECT report_day, 'broker', account, total_equity FROM broker_cash_fallback
    UNION ALL
    SELECT report_day, 'fixed', 'FIXED', amount FROM fixed_cash
    UNION ALL
    SELECT report_day, 'strategy', strategy, net FROM strategy_nav
), totals AS (
    SELECT report_day, 'total', t.label, coalesce(fsum(value) FILTER (
               section = t.label OR t.label = 'net_assets'
               OR (t.label = 'assets' AND section NOT IN ('loan', 'strategy'))
           ), 0)
    FROM lines,
         unnest(['exchange', 'broker', 'bank', 'loan', 'strategy', 'assets', 'net_assets']) t(label)
    GROUP BY report_day, t.label
), whole AS (
    SELECT * FROM lines UNION ALL SELECT * FROM totals
)
SELECT w.*, if(d.report_day IS NULL, NULL, coalesce(p.value, 0)) AS previous_value,
       w.value - previous_value AS delta
FROM whole w
LEFT JOIN report_days d ON d.report_day = w.report_day - 1
LEFT JOIN whole p ON p.report_day = w.report_day - 1 AND p.section = w.section AND p.label = w.label
