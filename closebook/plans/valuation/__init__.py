"""Net asset value (NAV): marks, asset and loan books, cash, the NAV statement and its controls."""
