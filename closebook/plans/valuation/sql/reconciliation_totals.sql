-- uses: nav_reconciliation
SELECT date_utc, coalesce(sum(notional) FILTER (status = 'included'), 0) AS included_notional,
       coalesce(sum(notional) FILTER (status = 'ignored'), 0) AS ignored_notional,
       count(*) FILTER (status = 'ignored') AS ignored_count
FROM nav_reconciliation GROUP BY ALL
