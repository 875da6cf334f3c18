-- uses: asset_and_open_positions, trading_report_rows
WITH written AS (
    SELECT report_day, 'open_positions_with_futures' AS report, notional
    FROM open_positions_with_futures
    UNION ALL
    SELECT date_utc, 'exchange_balance_summary', notional FROM exchange_balance_summary
    UNION ALL
    SELECT report_day, 'asset_and_open_positions', notional FROM asset_and_open_positions
    UNION ALL
    SELECT trade_date, report, 0 FROM trading_report_rows
), expected AS (
    SELECT report_day, unnest([
        'open_positions_with_futures', 'exchange_balance_summary', 'asset_and_open_positions',
        'trading_client_detail', 'trading_client_summary', 'trading_product_summary'
    ]) AS report
    FROM report_days
)
SELECT report_day, report, count(notional) AS row_count,
       if(report LIKE 'trading%', NULL, coalesce(sum(abs(notional)), 0)) AS gross_notional
FROM expected LEFT JOIN written USING (report_day, report) GROUP BY report_day, report
