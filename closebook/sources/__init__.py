"""Data sources: the firm's tables, landing folders, relational databases and ad hoc SQL."""
