WITH polls AS (
    SELECT * REPLACE (
        if(shape = 'equity', 'USD', upper(currency)) AS currency, coalesce(sub_key, '') AS sub_key
    )
    FROM balance_feeds WHERE as_of IS NOT NULL AND (shape = 'equity' OR currency IS NOT NULL)
)
SELECT account, endpoint, shape, currency,
       if(shape = 'typed' OR (shape = 'wallet' AND sub_key <> 'exchange'), sub_key, '')
           AS balance_type,
       sub_key, as_of, if(shape = 'spot', amount + locked, amount) AS balance
FROM polls WHERE shape IN ('spot', 'margin', 'wallet', 'typed', 'futures', 'swap', 'equity')
UNION
SELECT account, endpoint, shape, currency, 'Unrealized', sub_key, as_of, unrealized
FROM polls WHERE shape IN ('futures', 'swap')
UNION
SELECT account, endpoint, shape, currency, '', '', as_of, sum(amount)
FROM polls WHERE shape = 'vault' GROUP BY ALL
