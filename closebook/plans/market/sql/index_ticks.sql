SELECT symbol, tick_time, price FROM price_ticks WHERE feed = 'index' AND price > 0
