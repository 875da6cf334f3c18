"""Column expressions for contract terms, based on the ``instruments`` table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from closebook.functions import ColumnOrName, as_column
from closebook.functions.text import blank_to_null
from closebook.functions.times import midnight

DERIVATIVE_TYPES = ("SWAP", "FUTURE")
LISTED_FUTURE = "LISTED FUTURE"

# Coins per listed futures contract, keyed by symbol prefix. Other symbols default to 1.
FUTURES_CONTRACT_SIZES = {"ETH": 50, "BTC": 5}


def is_derivative() -> Column:
    """Return whether the instrument is a swap or a future, or null if its type is null."""
    return col("instrument_type").isin(*DERIVATIVE_TYPES)


def instrument_kind() -> Column:
    """Classify the type as ``derivative``, ``spot`` (any other type) or ``unknown`` (null)."""
    derivative = is_derivative()
    return when(derivative, "derivative").when(~derivative, "spot").otherwise("unknown")


def is_active_on(day: ColumnOrName) -> Column:
    """Return whether the instrument has no expiry or expires after the start of ``day``."""
    return coalesce(col("expiration_time") > midnight(day), lit(True))


def risk_currency() -> Column:
    """Return the underlying: position currency if linear, settlement currency if inverse."""
    is_linear = col("is_linear") > 0
    return when(is_linear, col("currency_position")).otherwise(
        col("currency_settlement")
    )


def position_currency() -> Column:
    """Return the position currency, falling back to the settlement currency if null or empty."""
    return coalesce(blank_to_null("currency_position"), "currency_settlement")


def futures_size(
    symbol: ColumnOrName, sizes: Mapping[str, int] = FUTURES_CONTRACT_SIZES
) -> Column:
    """Return the contract size of a listed future, in coins."""
    symbol = as_column(symbol)
    prefix_matches = [
        when(symbol.startswith(prefix), size) for prefix, size in sizes.items()
    ]
    return coalesce(*prefix_matches, lit(1))
