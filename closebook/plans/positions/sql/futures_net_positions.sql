-- uses: signed_fills, futures_marks
WITH held AS (
    SELECT report_day, account, upper(symbol) AS symbol,
           sum(if(sells, 0, signed_quantity))::BIGINT AS long_quantity,
           sum(if(sells, -signed_quantity, 0))::BIGINT AS short_quantity,
           sum(signed_quantity)::BIGINT AS position
    FROM (SELECT DISTINCT trade_date AS report_day FROM fills)
    JOIN signed_fills ON market = 'futures' AND fill_time <= report_day + TIME '16:00'
    GROUP BY 1, 2, 3
)
SELECT h.*, m.price AS mark_price, h.position * m.price AS notional
FROM held h LEFT JOIN futures_marks m
  ON m.symbol = h.symbol
 AND m.mark_time = timezone('UTC', timezone('America/Chicago', h.report_day + TIME '16:00'))
WHERE h.position <> 0
