WITH stores AS (
    SELECT 'trading_eod' AS table_name, max(trade_date) AS last_date FROM trading_eod
    UNION ALL SELECT 'eod_balances', max(date_utc) FROM eod_balances
    UNION ALL SELECT 'position_snapshots', max(snapshot_time)::DATE FROM position_snapshots
    UNION ALL SELECT 'fills', max(trade_date) FROM fills
    UNION ALL SELECT 'balance_feeds', max(as_of)::DATE FROM balance_feeds
    UNION ALL SELECT 'price_ticks', max(tick_time)::DATE FROM price_ticks
)
SELECT *, (max(last_date) OVER () - last_date)::INT AS days_behind FROM stores
