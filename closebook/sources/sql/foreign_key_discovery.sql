WITH cells AS (
    SELECT 'fills' AS table_name, COLUMNS(*)::VARCHAR FROM fills
    UNION ALL BY NAME SELECT 'trading_eod' AS table_name, COLUMNS(*)::VARCHAR FROM trading_eod
    UNION ALL BY NAME SELECT 'eod_balances' AS table_name, COLUMNS(*)::VARCHAR FROM eod_balances
    UNION ALL BY NAME SELECT 'balance_feeds' AS table_name, COLUMNS(*)::VARCHAR FROM balance_feeds
    UNION ALL BY NAME SELECT 'bank_balances' AS table_name, COLUMNS(*)::VARCHAR FROM bank_balances
    UNION ALL BY NAME SELECT 'price_ticks' AS table_name, COLUMNS(*)::VARCHAR FROM price_ticks
    UNION ALL BY NAME SELECT 'instruments' AS table_name, COLUMNS(*)::VARCHAR FROM instruments
    UNION ALL BY NAME SELECT 'daily_marks' AS table_name, COLUMNS(*)::VARCHAR FROM daily_marks
    UNION ALL BY NAME SELECT 'account_config' AS table_name, COLUMNS(*)::VARCHAR FROM account_config
    UNION ALL BY NAME
    SELECT 'position_snapshots' AS table_name, COLUMNS(*)::VARCHAR FROM position_snapshots
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS row_count
    FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
), sized AS (
    SELECT counted.*, data_type = 'VARCHAR' AS is_text,
           count(*) OVER whole AS value_count, sum(row_count) OVER whole AS all_rows
    FROM counted JOIN information_schema.columns USING (table_name, column_name)
    WHERE data_type IN ('VARCHAR', 'INTEGER', 'BIGINT')
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT own.table_name, own.column_name,
       other.table_name AS target_table, other.column_name AS target_column, own.value_count,
       own.value_count - count(*) AS orphan_values,
       (own.all_rows - sum(own.row_count))::BIGINT AS orphan_rows,
       count(*) / other.value_count AS target_coverage,
       other.value_count = other.all_rows AS target_is_unique
FROM sized own JOIN sized other USING (is_text, cell)
WHERE own.table_name != other.table_name
GROUP BY own.table_name, own.column_name, own.value_count, own.all_rows,
         other.table_name, other.column_name, other.value_count, other.all_rows
HAVING 100 * count(*) >= 90 * own.value_count
