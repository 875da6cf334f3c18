-- uses: open_positions_with_futures, exchange_balance_summary
SELECT * FROM open_positions_with_futures
UNION ALL
SELECT date_utc, as_of_utc, coalesce(r.target, endpoint), account, currency, balance, notional,
       notional / nullif(balance, 0) + 0, if(lower(balance_type) = 'unrealized', notional, 0),
       CASE WHEN lower(balance_type) = 'unrealized' THEN 'UNREALIZED'
            WHEN account_type = 'EXCHLOAN' AND account NOT LIKE 'LEND%' THEN 'MARGINLOAN'
            WHEN account_type = 'FUND' AND balance > 0 THEN 'ASSET'
            ELSE account_type END,
       as_of_utc, 1, currency
FROM exchange_balance_summary
LEFT JOIN report_rules r ON r.kind = 'endpoint_exchange' AND r.name = endpoint
