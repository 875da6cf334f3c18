SELECT * FROM instruments QUALIFY id = max(id) OVER (PARTITION BY endpoint, symbol)
