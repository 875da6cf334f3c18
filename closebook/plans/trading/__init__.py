"""Queries over trading system data: fills, end-of-day entries and instruments."""
