"""Generic DataFrame transformations, independent of the firm's tables.

Each is designed for skewed data, where one key may hold a large share of all rows: rows are reduced
before the shuffle, and windows only run over partitions whose size is bounded by the calendar.
"""
