-- uses: report_days, net_open_positions_report, futures_positions
WITH used AS (
    SELECT report_day, max(eod_date) AS eod_date
    FROM report_days JOIN futures_positions ON eod_date BETWEEN report_day - 6 AND report_day
    GROUP BY ALL
)
SELECT report_day,
       timezone('UTC', timezone('America/Chicago', report_day + TIME '16:00')) AS utc_timestamp,
       * EXCLUDE (report_day)
FROM net_open_positions_report SEMI JOIN report_days USING (report_day)
UNION ALL
SELECT report_day, timezone('UTC', timezone('America/Chicago', eod_date + TIME '16:00')), 'BROKER',
       account, instrument, position, notional, price, 0, 'LISTED FUTURE', expiration_time, 1,
       underlying
FROM used JOIN futures_positions USING (eod_date)
