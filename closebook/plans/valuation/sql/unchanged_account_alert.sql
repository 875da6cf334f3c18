-- uses: daily_nav_report
SELECT report_day, section, label, value
FROM daily_nav_report
WHERE section <> 'total' AND abs(delta) <= 0.000001
  AND label NOT IN (SELECT account FROM account_config WHERE alert_muted)
