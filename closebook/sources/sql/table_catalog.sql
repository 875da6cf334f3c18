WITH cells AS (
    SELECT 'fills' AS table_name, COLUMNS(*)::VARCHAR FROM fills
    UNION ALL BY NAME SELECT 'trading_eod' AS table_name, COLUMNS(*)::VARCHAR FROM trading_eod
    UNION ALL BY NAME SELECT 'eod_balances' AS table_name, COLUMNS(*)::VARCHAR FROM eod_balances
    UNION ALL BY NAME SELECT 'bank_balances' AS table_name, COLUMNS(*)::VARCHAR FROM bank_balances
    UNION ALL BY NAME
    SELECT 'position_snapshots' AS table_name, COLUMNS(*)::VARCHAR FROM position_snapshots
), measured AS (
    SELECT table_name, column_name, count(*) - count(cell) AS null_count,
           max(length(cell)) AS longest
    FROM cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
)
SELECT table_name, column_name, ordinal_position AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       coalesce(null_count, 0) AS null_count,
       if(data_type = 'VARCHAR', longest, NULL)::INT AS max_length
FROM information_schema.columns LEFT JOIN measured USING (table_name, column_name)
WHERE table_name IN ('fills', 'trading_eod', 'eod_balances', 'bank_balances', 'position_snapshots')
