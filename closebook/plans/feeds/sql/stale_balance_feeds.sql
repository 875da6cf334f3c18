WITH days AS (
    SELECT DISTINCT as_of::DATE AS report_day FROM balance_feeds WHERE as_of IS NOT NULL
), seen AS (
    SELECT report_day, account,
           max(as_of) FILTER (as_of <= report_day + TIME '16:05') AS last_as_of,
           max(as_of) AS newest
    FROM days, balance_feeds GROUP BY report_day, account
)
SELECT report_day, account, last_as_of, (report_day - last_as_of::DATE)::INT AS silent_days,
       newest > last_as_of AS resumed
FROM seen WHERE last_as_of < report_day + TIME '13:00'
