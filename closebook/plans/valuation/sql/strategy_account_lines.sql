-- uses: account_values
WITH lines AS (
    SELECT report_day, strategy, line_no, account, round_even(value, 0) AS value
    FROM account_values WHERE strategy IS NOT NULL
)
SELECT l.*, p.value AS previous_value, l.value - p.value AS delta
FROM lines l LEFT JOIN lines p ON p.account = l.account AND p.report_day = l.report_day - 1
