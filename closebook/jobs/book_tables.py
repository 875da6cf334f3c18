"""Publish fills and end-of-day entries for analysts, who often join them on the book-day key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from closebook.functions.amounts import (
    exact_sum,
    from_nano,
    total,
    normalize_negative_zero,
)
from closebook.plans.trading.fills import PRICE, QUANTITY, in_market_units
from closebook.session import new_run_dir
from closebook.sinks.published import PublishedTables
from closebook.sources.books import Books

DATABASE = "books"
BOOK_TABLES = ("fills", "trading_eod")

# Including date and symbol avoids skew: even the busiest account is spread across all buckets.
BOOK_DAY_KEY = ("trade_date", "client", "account", "endpoint", "symbol")


def publish_book_tables(
    books: Books, out_dir: str, database: str = DATABASE, buckets: int | None = None
) -> Books:
    """Write both tables in full, bucketed by book day, and return ``Books`` backed by them."""
    tables = {name: getattr(books, name) for name in BOOK_TABLES}
    published = PublishedTables(books.spark, out_dir, database).publish(
        tables, BOOK_DAY_KEY, buckets
    )
    return Books(books.spark, books.data_dir, **published)


def compute_fee_rates(fills: DataFrame, trading_eod: DataFrame) -> DataFrame:
    """Compute ``fee``, ``turnover``, ``fee_rate`` and each table's row count per book day.

    Paid fees are negative and give a positive ``fee_rate``. Fills with a null client match no entry.
    On the published tables, neither the aggregations nor the join require a shuffle.
    """
    turnover = total(in_market_units(F.abs(col(QUANTITY) * col(PRICE))))
    fee = from_nano(exact_sum("amount", col("entry_type") == "FEE"))
    count = F.count("*")
    fill_totals = fills.groupBy(*BOOK_DAY_KEY).agg(
        count.alias("fill_count"), turnover.alias("turnover")
    )
    eod_totals = trading_eod.groupBy(*BOOK_DAY_KEY).agg(
        count.alias("entry_count"), fee.alias("fee")
    )
    return (
        fill_totals.join(eod_totals, list(BOOK_DAY_KEY), "full")
        .select(*BOOK_DAY_KEY, "fill_count", "entry_count", "turnover", "fee")
        .fillna(0)
        .withColumn(
            "fee_rate", normalize_negative_zero(try_divide(-col("fee"), "turnover"))
        )
    )


def book_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``books.fills`` and ``books.trading_eod`` and return the fee rate per book day."""
    published = publish_book_tables(
        Books(spark, data_dir), new_run_dir(spark, "book-tables")
    )
    return compute_fee_rates(published.fills, published.trading_eod)
