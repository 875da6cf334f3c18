-- uses: report_days, client_pnl_by_type, client_pnl_attribution, client_fill_summary, account_fill_summary, fills_vs_eod_breaks, feed_vs_ledger_breaks, invalid_trading_names, ohlc_daily_bars
WITH written (report, report_day, control) AS (
    SELECT 'client_pnl_by_type', trade_date, pnl FROM client_pnl_by_type
    UNION ALL SELECT 'client_pnl_attribution', trade_date, notional FROM client_pnl_attribution
    UNION ALL SELECT 'client_fill_summary', trade_date, notional FROM client_fill_summary
    UNION ALL SELECT 'account_fill_summary', trade_date, notional FROM account_fill_summary
    UNION ALL SELECT 'fills_vs_eod_breaks', trade_date, unexplained FROM fills_vs_eod_breaks
    UNION ALL SELECT 'feed_vs_ledger_breaks', report_day, feed_balance::DOUBLE FROM feed_vs_ledger_breaks
    UNION ALL SELECT 'invalid_trading_names', trade_date, position_count FROM invalid_trading_names
    UNION ALL SELECT 'ohlc_daily_bars', bar_date, close_price FROM ohlc_daily_bars
    UNION ALL
    SELECT 'contract_catalog', report_day, contract_size
    FROM report_days, instruments
    WHERE symbol IS NOT NULL AND instrument_type IS NOT NULL
      AND (instrument_type NOT IN ('SWAP', 'FUTURE') OR expiration_time >= report_day::TIMESTAMP)
    QUALIFY id = max(id) OVER (PARTITION BY report_day, endpoint, upper(symbol))
), reports AS (
    SELECT unnest(['client_pnl_by_type', 'client_pnl_attribution', 'client_fill_summary',
                   'account_fill_summary', 'fills_vs_eod_breaks', 'feed_vs_ledger_breaks',
                   'invalid_trading_names', 'ohlc_daily_bars', 'contract_catalog']) AS report
)
SELECT report_day, report, count(written.report) AS row_count, coalesce(sum(abs(control)), 0) AS control_total
FROM report_days CROSS JOIN reports LEFT JOIN written USING (report_day, report)
GROUP BY ALL
