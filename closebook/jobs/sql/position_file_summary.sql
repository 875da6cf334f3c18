-- uses: asset_and_open_positions
SELECT report_day, exchange, regexp_replace(account, ' Margin Loan$', '') AS account, instrument,
       sum(position) AS position, sum(notional) AS notional, count(*) AS row_count
FROM asset_and_open_positions GROUP BY 1, 2, 3, 4
