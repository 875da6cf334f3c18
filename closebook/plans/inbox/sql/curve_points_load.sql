-- uses: inbox_lines
WITH raw AS (
    SELECT file_name[8:-16] AS curve, try_cast(file_name[-14:-5] AS DATE) AS anchor_date, line_no,
           fields[list_position(header, 'Type')] AS point_type,
           fields[list_position(header, 'Maturity Date')] AS maturity,
           fields[list_position(header, 'Adjusted YTM')] AS ytm
    FROM inbox_lines
    WHERE regexp_full_match(file_name, '(?s)curves/.+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
)
SELECT curve, anchor_date, try_cast(maturity AS DATE) AS maturity_date, point_type,
       try_cast(ytm AS DOUBLE) AS rate
FROM raw
WHERE point_type IN ('Deposit', 'Bond') AND regexp_full_match(ytm, '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(maturity, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND maturity_date > anchor_date
QUALIFY row_number() OVER (PARTITION BY curve, anchor_date, maturity ORDER BY line_no) = 1
