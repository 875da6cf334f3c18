-- uses: current_instruments
WITH usage AS (
    SELECT endpoint, symbol, count(*) AS fill_count, min(fill_time) AS first_fill, max(fill_time) AS last_fill
    FROM fills GROUP BY ALL
)
SELECT usage.*, id AS instrument_id, instrument_type, contract_size, expiration_time,
       CASE WHEN id IS NULL THEN 'undefined'
            WHEN last_fill > expiration_time THEN 'traded_after_expiry'
            WHEN is_active IS DISTINCT FROM 1 THEN 'inactive'
            ELSE 'ok' END AS standing
FROM usage LEFT JOIN current_instruments USING (endpoint, symbol)
