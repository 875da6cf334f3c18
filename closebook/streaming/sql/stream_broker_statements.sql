-- uses: broker_statement_load
SELECT account, max(day) FILTER (usable) AS statement_date,
       arg_max(total_equity, day) FILTER (usable) AS total_equity, count(*) AS file_count,
       count(*) FILTER (status <> 'ok') AS broken_count
FROM (
    SELECT *, statement_date AS day, status = 'ok' AND isodow(statement_date) <= 5 AS usable
    FROM broker_statement_load WHERE status <> 'bad_name'
)
GROUP BY account
