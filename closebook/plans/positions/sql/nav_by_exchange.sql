-- uses: asset_and_open_positions
SELECT report_day, exchange, sum(notional) AS notional, count(*) AS row_count
FROM asset_and_open_positions GROUP BY ALL
