-- uses: signed_fills
WITH prices AS (
    SELECT mark_date AS eod_date, symbol, arg_min(price, mark_id) AS price
    FROM daily_marks WHERE source = 'settlement' AND price IS NOT NULL GROUP BY ALL
), held AS (
    SELECT eod_date, account, symbol, price, max(fill_time) AS as_of,
           sum(signed_quantity)::BIGINT AS contracts, sum(signed_cost) AS cost,
           CASE left(symbol, 3) WHEN 'ETH' THEN 50 WHEN 'BTC' THEN 5 ELSE 1 END AS size
    FROM prices JOIN signed_fills USING (symbol)
    WHERE market = 'futures' AND fill_time <= eod_date + TIME '16:00'
    GROUP BY eod_date, account, symbol, price
), listings AS (
    SELECT * FROM instruments QUALIFY id = max(id) OVER (PARTITION BY symbol)
)
SELECT eod_date, account, symbol AS instrument, left(symbol, 3) AS underlying,
       coalesce(r.end_date::TIMESTAMP, expiration_time) AS expiration_time, as_of,
       contracts AS position, price, contracts * price * size AS notional,
       cost * size AS entry_cost, notional - entry_cost AS unrealized_pnl
FROM held JOIN listings USING (symbol)
LEFT JOIN report_rules r ON r.kind = 'expiry_override' AND r.name = right(symbol, 2)
WHERE contracts <> 0
