-- uses: open_books
SELECT * FROM open_books o
WHERE endpoint IN ('FEE', 'FUND', 'LEND', 'REBATE', 'REWARD', 'YIELD', 'MERF') OR EXISTS (
    FROM eod_balances b WHERE b.account = o.account AND b.date_utc = o.trade_date AND b.balance <> 0
)
