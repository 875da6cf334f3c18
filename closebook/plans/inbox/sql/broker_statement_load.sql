-- uses: inbox_lines
WITH totals AS (
    SELECT file_name, line_no, trim(fields[list_position(header, 'TOTAL EQUITY')], ' ') AS equity
    FROM inbox_lines WHERE fields[1] = 'M'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
), judged AS (
    SELECT file_name, equity,
           if(regexp_full_match(file_name, '(?s)broker/.+_[0-9]{8}\.CSV'),
              try_strptime(file_name[-12:-5], '%Y%m%d')::DATE, NULL) AS statement_date,
           CASE WHEN statement_date IS NULL THEN 'bad_name'
                WHEN line_no IS NULL THEN 'no_total'
                WHEN regexp_full_match(equity, '-?[0-9]+(\.[0-9]+)?') THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM inbox_files LEFT JOIN totals USING (file_name) WHERE file_name LIKE 'broker/%'
)
SELECT file_name, if(status = 'bad_name', NULL, file_name[8:-14]) AS account, statement_date,
       status, if(status = 'ok', try_cast(equity AS DOUBLE), NULL) AS total_equity
FROM judged
