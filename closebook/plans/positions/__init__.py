"""Open derivative positions, the daily position file, and the risk metrics derived from them."""
