-- uses: polled_balances
SELECT * EXCLUDE (instant) FROM polled_balances WHERE instant = 'cut'
