"""Idempotent sinks that can be retried after a failure without losing or duplicating rows."""
