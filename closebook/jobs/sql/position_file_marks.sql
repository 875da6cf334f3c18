-- uses: asset_and_open_positions
SELECT report_day, instrument, avg(mark_price) AS mean_mark, min(mark_price) AS min_mark,
       max(mark_price) AS max_mark, sum(unrealized_pnl) AS unrealized_pnl, count(*) AS row_count
FROM asset_and_open_positions GROUP BY ALL
