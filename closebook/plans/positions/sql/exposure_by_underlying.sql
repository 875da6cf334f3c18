-- uses: asset_and_open_positions
WITH nets AS (
    SELECT report_day, coalesce(nullif(underlying, ''), 'UNKNOWN') AS underlying,
           regexp_replace(account, ' Margin Loan$', '') AS account, sum(notional) AS net,
           sum(if(instrument_type IN ('SWAP', 'FUTURE', 'LISTED FUTURE'), notional, 0))
               AS derivatives
    FROM asset_and_open_positions GROUP BY 1, 2, 3
)
SELECT report_day, underlying, sum(greatest(net, 0)) AS long_notional,
       sum(least(net, 0)) AS short_notional, sum(net) AS net_notional,
       sum(derivatives) AS derivative_notional
FROM nets GROUP BY ALL
