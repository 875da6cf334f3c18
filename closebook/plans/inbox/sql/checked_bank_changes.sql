-- uses: inbox_lines
WITH lines AS (
    SELECT *, [lower(name) FOR name IN header] AS names
    FROM inbox_lines WHERE file_name LIKE 'changes/%'
), raw AS (
    SELECT file_name, line_no, arrived_at, list_unique(names) < len(names) AS ambiguous,
           nullif(fields[list_position(names, 'op')], '') AS op,
           nullif(regexp_extract(fields[list_position(names, 'id')],
                                 '^(-?[0-9]+)(\.[0-9]+)?$', 1), '') AS id,
           nullif(fields[list_position(names, 'bank_account')], '') AS bank_account,
           nullif(fields[list_position(names, 'currency')], '') AS currency,
           nullif(fields[list_position(names, 'trade_date')], '') AS trade_date,
           nullif(regexp_extract(fields[list_position(names, 'balance')],
                                 '^-?[0-9]+(\.[0-9]+)?$'), '') AS balance,
           nullif(regexp_extract(fields[list_position(names, 'revision')],
                                 '^(-?[0-9]+)(\.[0-9]+)?$', 1), '') AS revision,
           if(list_contains(names, 'source'),
              nullif(fields[list_position(names, 'source')], ''), 'manual') AS source
    FROM lines
), judged AS (
    SELECT *, CASE
        WHEN ambiguous THEN 'header'
        WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'op'
        WHEN try_cast(id AS BIGINT) IS NULL THEN 'id'
        WHEN bank_account IS NULL OR length(bank_account) > 24 THEN 'bank_account'
        WHEN currency IS NULL OR length(currency) > 8 THEN 'currency'
        WHEN trade_date IS NULL OR length(trade_date) > 8 THEN 'trade_date'
        WHEN balance IS NOT NULL AND try_cast(balance AS DECIMAL(38, 9)) IS NULL THEN 'balance'
        WHEN revision::DOUBLE NOT BETWEEN 0 AND 255 THEN 'revision'
        WHEN length(source) > 16 THEN 'source'
    END AS error
    FROM raw
)
SELECT arrived_at, file_name, line_no, error, op, try_cast(id AS BIGINT) AS id, bank_account,
       currency, trade_date, try_cast(balance AS DECIMAL(38, 9)) AS balance,
       try_cast(revision AS INT) AS revision, source
FROM judged WHERE error IS NULL
UNION ALL BY NAME
SELECT arrived_at, file_name, line_no, error FROM judged WHERE error IS NOT NULL
