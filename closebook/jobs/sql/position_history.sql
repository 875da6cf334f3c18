-- uses: side_entries, signed_fills
WITH snapshot_spans AS (
    SELECT account, snapshot_time, snapshot_time + INTERVAL '300.000001 seconds' AS valid_to,
           greatest(
               snapshot_time - INTERVAL 10 MINUTE,
               lag(valid_to) OVER (PARTITION BY account ORDER BY snapshot_time)
           ) AS valid_from
    FROM (SELECT DISTINCT account, snapshot_time FROM position_snapshots)
), after_fills AS (
    SELECT DISTINCT account, symbol, fill_time,
           sum(signed_quantity) OVER (PARTITION BY account, symbol ORDER BY fill_time) AS position
    FROM signed_fills WHERE market = 'futures'
), changed AS (
    FROM after_fills
    QUALIFY position <> lag(position, 1, 0) OVER (PARTITION BY account, symbol ORDER BY fill_time)
)
SELECT 'venue' AS kind, account, symbol AS instrument, valid_from, valid_to,
       sum(direction * abs(quantity)) AS position
FROM side_entries JOIN snapshot_spans USING (account, snapshot_time)
GROUP BY ALL HAVING abs(position) >= 0.000001
UNION ALL
SELECT 'futures', account, symbol, fill_time,
       lead(fill_time) OVER (PARTITION BY account, symbol ORDER BY fill_time), position::DOUBLE
FROM changed QUALIFY position <> 0
