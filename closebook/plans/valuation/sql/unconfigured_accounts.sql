-- uses: both_books
WITH problems AS (
    SELECT 'no_book' AS problem, account, date_utc
    FROM eod_balances LEFT JOIN account_config USING (account)
    WHERE balance <> 0 AND asset_label IS NULL AND loan_label IS NULL
    UNION ALL
    SELECT 'unmapped', account, date_utc
    FROM both_books LEFT JOIN account_config USING (account) WHERE account_type IS NULL
    UNION ALL
    SELECT 'unlisted', account, date_utc
    FROM both_books LEFT JOIN account_config USING (account) WHERE nav_section IS NULL
)
SELECT problem, account, count(*) AS row_count, min(date_utc) AS first_date,
       max(date_utc) AS last_date
FROM problems GROUP BY ALL
