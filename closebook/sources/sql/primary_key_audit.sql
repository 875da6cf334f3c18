WITH declared (table_name, key_columns) AS (VALUES
    ('fills', ['feed', 'tid']),
    ('trading_eod', ['trade_date', 'trader', 'client', 'endpoint', 'account', 'symbol', 'product', 'entry_type']),
    ('eod_balances', ['date_utc', 'account', 'currency', 'balance_type']),
    ('balance_feeds', ['account', 'endpoint', 'shape', 'currency', 'sub_key', 'as_of']),
    ('position_snapshots', ['account', 'snapshot_time']),
    ('price_ticks', ['feed', 'endpoint', 'symbol', 'tick_time']),
    ('bank_balances', ['id']),
    ('instruments', ['id'])
), keys (table_name, copies, variants, has_null) AS (
    SELECT 'fills', count(*), count(DISTINCT t), (feed || tid || '') IS NULL
    FROM fills t GROUP BY feed, tid
    UNION ALL
    SELECT 'trading_eod', count(*), count(DISTINCT t), (trade_date || trader || client || endpoint || account || symbol || product || entry_type || '') IS NULL
    FROM trading_eod t GROUP BY trade_date, trader, client, endpoint, account, symbol, product, entry_type
    UNION ALL
    SELECT 'eod_balances', count(*), count(DISTINCT t), (date_utc || account || currency || balance_type || '') IS NULL
    FROM eod_balances t GROUP BY date_utc, account, currency, balance_type
    UNION ALL
    SELECT 'balance_feeds', count(*), count(DISTINCT t), (account || endpoint || shape || currency || sub_key || as_of || '') IS NULL
    FROM balance_feeds t GROUP BY account, endpoint, shape, currency, sub_key, as_of
    UNION ALL
    SELECT 'position_snapshots', count(*), count(DISTINCT t), (account || snapshot_time || '') IS NULL
    FROM position_snapshots t GROUP BY account, snapshot_time
    UNION ALL
    SELECT 'price_ticks', count(*), count(DISTINCT t), (feed || endpoint || symbol || tick_time || '') IS NULL
    FROM price_ticks t GROUP BY feed, endpoint, symbol, tick_time
    UNION ALL
    SELECT 'bank_balances', count(*), count(DISTINCT t), (id || '') IS NULL
    FROM bank_balances t GROUP BY id
    UNION ALL
    SELECT 'instruments', count(*), count(DISTINCT t), (id || '') IS NULL
    FROM instruments t GROUP BY id
)
SELECT table_name, key_columns, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows, count(copies) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys
FROM declared LEFT JOIN keys USING (table_name)
GROUP BY ALL
