-- uses: current_instruments, unpriced_currencies
WITH RECURSIVE quoted AS (
    SELECT m.mark_date, upper(i.symbol_root) AS base, upper(i.currency_quote) AS quote,
           avg(m.price) AS rate
    FROM daily_marks m
    JOIN current_instruments i USING (endpoint, symbol)
    WHERE m.source = 'venue' AND m.price > 0 AND i.instrument_type = 'SPOT'
      AND base <> '' AND quote <> '' AND base <> quote
    GROUP BY ALL
), links AS (
    FROM quoted
    UNION ALL
    SELECT q.mark_date, q.quote, q.base, 1 / q.rate
    FROM quoted q
    ANTI JOIN quoted back
      ON back.mark_date = q.mark_date AND back.base = q.quote AND back.quote = q.base
), walks AS (
    SELECT DISTINCT mark_date, 'USD' AS currency, 0 AS steps FROM links
    UNION
    SELECT w.mark_date, l.base, w.steps + 1
    FROM walks w JOIN links l ON l.mark_date = w.mark_date AND l.quote = w.currency
    WHERE w.steps < (SELECT count(DISTINCT base) FROM links)
), distances AS (
    SELECT mark_date, currency, min(steps) AS steps FROM walks GROUP BY ALL
), shortest AS (
    SELECT mark_date, currency, ['USD'] AS path, 1::DOUBLE AS usd_rate
    FROM distances WHERE steps = 0
    UNION ALL
    SELECT s.mark_date, l.base, list_prepend(l.base, s.path), l.rate * s.usd_rate
    FROM shortest s
    JOIN links l ON l.mark_date = s.mark_date AND l.quote = s.currency
    JOIN distances d ON d.mark_date = s.mark_date AND d.currency = l.base AND d.steps = len(s.path)
), rates AS (
    FROM shortest WHERE currency <> 'USD'
    QUALIFY row_number() OVER (PARTITION BY mark_date, currency ORDER BY path) = 1
), unpriced AS (
    SELECT date_utc AS mark_date, currency, sum(balance) AS unpriced_balance
    FROM unpriced_currencies WHERE currency <> 'USD' GROUP BY ALL
)
SELECT mark_date, currency, path, usd_rate, unpriced_balance,
       unpriced_balance * usd_rate AS recovered_notional
FROM rates FULL JOIN unpriced USING (mark_date, currency)
