-- uses: checked_bank_changes
WITH changes AS (
    SELECT *, [bank_account, currency, trade_date] AS k,
           row_number() OVER (ORDER BY arrived_at, file_name, line_no) AS step
    FROM checked_bank_changes WHERE error IS NULL
), stored AS (
    SELECT id, [bank_account, currency, trade_date] AS k, balance, source, 0 AS step
    FROM bank_balances
), existence AS (
    SELECT *, lag(op) OVER (PARTITION BY k ORDER BY step) AS op_before FROM changes WHERE op <> 'U'
), ever AS (
    SELECT * FROM stored
    UNION ALL
    SELECT id, k, balance, source, step FROM existence
    WHERE op = 'I' AND (op_before = 'D' OR (op_before IS NULL AND k NOT IN (SELECT k FROM stored)))
)
SELECT r.id, r.k[1] AS bank_account, r.k[2] AS currency, r.k[3] AS trade_date,
       if(u.op IS NULL, r.balance, u.balance) AS balance,
       if(u.op IS NULL, r.source, u.source) AS source, r.step > 0 AS inserted
FROM ever r LEFT JOIN changes u ON u.k = r.k AND u.op = 'U' AND u.step > r.step
WHERE NOT EXISTS (FROM changes d WHERE d.k = r.k AND d.op = 'D' AND d.step > r.step)
QUALIFY row_number() OVER (PARTITION BY r.id, r.step ORDER BY u.step DESC) = 1
