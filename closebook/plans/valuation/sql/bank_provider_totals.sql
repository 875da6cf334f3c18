-- uses: bank_positions
SELECT balance_date, coalesce(api_name, 'by hand') AS provider, p.currency,
       sum(p.balance) AS balance, count(*) AS row_count
FROM bank_positions p JOIN bank_balances USING (id) GROUP BY ALL
