"""Price feed outages, during which marks and reference rates were stale or missing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from closebook.functions.text import null_to_empty
from closebook.operators.gaps import find_gaps
from closebook.sources.books import read_table

# Matches the price lookback window, so a shorter gap leaves nothing unpriced.
MAX_TICK_GAP = timedelta(minutes=65)
SERIES_KEY = ("feed", "endpoint", "symbol")


def find_feed_outages(
    price_ticks: DataFrame,
    gap_threshold: timedelta = MAX_TICK_GAP,
    now: Column | None = None,
) -> DataFrame:
    """Run :func:`find_gaps` on the index, venue and futures series. ``now`` is a UTC timestamp.

    Only ticks with a positive price count. Futures symbols are uppercased because the feed's casing
    is inconsistent. Gaps caused by weekends or contract expiry are still reported.
    """
    symbol = when(col("feed") == "futures", upper("symbol")).otherwise(col("symbol"))
    is_valid = col("feed").isin("index", "venue", "futures") & (col("price") > 0)
    normalised_keys = {"endpoint": null_to_empty("endpoint"), "symbol": symbol}
    ticks = price_ticks.where(is_valid).withColumns(normalised_keys)
    return find_gaps(ticks, SERIES_KEY, "tick_time", gap_threshold, now)


def price_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price series gap longer than 65 minutes, with the preceding run of ticks."""
    return find_feed_outages(read_table(spark, data_dir, "price_ticks"))
