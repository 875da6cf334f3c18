-- uses: net_open_positions_report, index_ticks
WITH held AS (
    SELECT DISTINCT report_day, underlying,
           timezone('UTC', timezone('America/Chicago', report_day + TIME '16:00')) AS cut
    FROM net_open_positions_report
)
SELECT report_day, underlying, time_bucket(INTERVAL 15 MINUTE, tick_time) AS bucket_start,
       max(price) AS max_price
FROM held JOIN index_ticks
  ON symbol = underlying AND tick_time BETWEEN cut - INTERVAL 48 HOUR AND cut
GROUP BY ALL
