-- uses: side_entries
WITH chosen AS (
    SELECT snapshot_time::DATE AS report_day, account, min(snapshot_time) AS snapshot_time
    FROM position_snapshots WHERE snapshot_time::TIME BETWEEN TIME '15:55' AND TIME '16:10'
    GROUP BY 1, 2
), netted AS (
    SELECT report_day, upper(exchange) AS exchange, upper(account) AS account, symbol AS instrument,
           sum(direction * abs(quantity)) AS position,
           coalesce(sum(direction * abs(notional)), 0) AS notional, max(mark_price) AS mark_price,
           coalesce(sum(unrealized_pnl), 0) AS unrealized_pnl
    FROM chosen JOIN side_entries USING (account, snapshot_time) GROUP BY 1, 2, 3, 4
)
SELECT n.*, instrument_type, expiration_time, is_linear,
       if(is_linear > 0, currency_position, currency_settlement) AS underlying
FROM netted n LEFT JOIN instruments i
  ON i.symbol = n.instrument AND upper(i.exchange) = n.exchange
 AND i.instrument_type IN ('SWAP', 'FUTURE') AND i.expiration_time >= n.report_day + TIME '16:00'
WHERE abs(n.position) >= 0.000001
QUALIFY row_number() OVER (
    PARTITION BY n.report_day, n.exchange, n.account, n.instrument ORDER BY i.id DESC
) = 1
