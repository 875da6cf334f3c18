-- uses: reconciliation_breaks
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date_utc, currency, side ORDER BY balance) AS place
    FROM reconciliation_breaks
), possible AS MATERIALIZED (
    SELECT date_utc, currency, l.place AS ledger_place, r.place AS report_place,
           abs(l.balance - r.balance) AS difference
    FROM ranked l JOIN ranked r USING (date_utc, currency)
    WHERE l.side = 'ledger' AND r.side = 'report'
      AND 100 * difference <= greatest(abs(l.balance), abs(r.balance))
), chains AS (
    -- Pairs that cross can be uncrossed at no cost, so some best pairing rises on both sides.
    SELECT *, 1::BIGINT AS pairs FROM possible
    UNION ALL
    SELECT p.* REPLACE (min(c.difference + p.difference) AS difference), c.pairs + 1
    FROM chains c JOIN possible p USING (date_utc, currency)
    WHERE p.ledger_place > c.ledger_place AND p.report_place > c.report_place
    GROUP BY ALL
), best AS (
    FROM chains
    QUALIFY row_number() OVER (PARTITION BY date_utc, currency ORDER BY pairs DESC, difference) = 1
), sides AS (
    SELECT date_utc, currency, count(*) FILTER (side = 'ledger') AS ledger_breaks,
           count(*) FILTER (side = 'report') AS report_breaks
    FROM ranked GROUP BY ALL
)
SELECT sides.*, coalesce(pairs, 0) AS pair_count,
       ledger_breaks + report_breaks - 2 * pair_count AS open_breaks,
       coalesce(difference, 0)::DECIMAL(38, 9) AS total_difference
FROM sides LEFT JOIN best USING (date_utc, currency)
