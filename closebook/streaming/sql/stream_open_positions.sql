-- uses: side_entries
WITH newest AS (
    SELECT upper(account) AS account, max(snapshot_time) AS snapshot_time
    FROM position_snapshots GROUP BY 1
)
SELECT n.account, symbol AS instrument, n.snapshot_time, sum(direction * abs(quantity)) AS position
FROM newest n
JOIN side_entries e ON upper(e.account) = n.account AND e.snapshot_time = n.snapshot_time
WHERE copy_no = 1
GROUP BY ALL HAVING abs(sum(direction * abs(quantity))) >= 0.000001
