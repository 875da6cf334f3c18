SELECT account, endpoint, shape, upper(coalesce(currency, '')) AS currency,
       coalesce(sub_key, '') AS sub_key, as_of, amount, locked, unrealized
FROM balance_feeds WHERE as_of IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account, endpoint, shape, upper(coalesce(currency, '')), coalesce(sub_key, '')
    ORDER BY as_of DESC, amount DESC NULLS LAST, locked DESC NULLS LAST, unrealized DESC NULLS LAST
) = 1
