"""Instrument definitions and the instrument catalogs used by reports and backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper, when

from closebook.functions.instruments import (
    instrument_kind,
    is_active_on,
    is_derivative,
    risk_currency,
)
from closebook.functions.times import midnight
from closebook.operators.joins import Names, broadcast_lookup, filter_by_names
from closebook.operators.picks import last_per_key
from closebook.sources.books import Books

LISTING_KEY = ("endpoint", "symbol")


def with_definition(
    rows: DataFrame,
    instruments: DataFrame,
    terms: Sequence[str],
    keys: Sequence[str] = LISTING_KEY,
    how: str = "left",
) -> DataFrame:
    """Join the ``terms`` columns of the latest instrument definition (highest id) on ``keys``."""
    columns = dict.fromkeys([*keys, "id", *terms])
    latest = last_per_key(instruments.select(*columns), keys, ["id"]).select(
        *keys, *terms
    )
    return broadcast_lookup(rows, latest, keys, how)


def filter_unexpired_instruments(
    instruments: DataFrame, start_date: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return all spot instruments and the derivatives unexpired at the start of ``start_date``.

    If ``per`` is given, build a separate catalog for each group of those columns.
    """
    unexpired = instruments.where(
        col("symbol").isNotNull()
        & (
            ~is_derivative()
            | (is_derivative() & (col("expiration_time") >= midnight(start_date)))
        )
    )
    normalized = unexpired.select(
        *per,
        "id",
        "endpoint",
        upper("symbol").alias("symbol"),
        instrument_kind().alias("kind"),
        "symbol_exch",
        upper("exchange").alias("exchange"),
        "instrument_type",
        "expiration_time",
        "is_active",
        "contract_size",
        "qty_multiplier",
        risk_currency().alias("underlying"),
    )
    return last_per_key(normalized, [*per, *LISTING_KEY], ["id"]).drop("id")


def summarize_contract_usage(
    fills: DataFrame, instruments: DataFrame, symbols: Names | None = None
) -> DataFrame:
    """Summarize fills and instrument status per listing, optionally filtered to ``symbols``.

    ``standing`` is the first status that applies to the latest definition: ``undefined``,
    ``traded_after_expiry``, ``inactive`` or ``ok``. Expiration times are compared as stored.
    """
    usage = (
        filter_by_names(fills, "symbol", symbols)
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("fill_count"),
            F.min("fill_time").alias("first_fill"),
            F.max("fill_time").alias("last_fill"),
        )
    )
    status = (
        when(col("id").isNull(), "undefined")
        .when(col("last_fill") > col("expiration_time"), "traded_after_expiry")
        .when(col("is_active").eqNullSafe(1), "ok")
        .otherwise("inactive")
    )
    term_cols = ["instrument_type", "contract_size", "expiration_time"]
    return with_definition(usage, instruments, ["id", "is_active", *term_cols]).select(
        *usage.columns,
        col("id").alias("instrument_id"),
        *term_cols,
        status.alias("standing"),
    )


def listings_in_use(trading_eod: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each day's active listings, across all venues, for the symbols in its EOD entries."""
    listings = instruments.where(col("is_active") == 1).select(
        *LISTING_KEY,
        "symbol_exch",
        "instrument_type",
        "qty_multiplier",
        "currency_position",
        "currency_quote",
        "expiration_time",
    )
    symbols = trading_eod.select("trade_date", "symbol").distinct()
    is_active = is_active_on("trade_date")
    matched = broadcast_lookup(
        symbols, listings.distinct(), ["symbol"], "inner", is_active
    )
    return matched.select("trade_date", *listings.columns)


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one definition per endpoint and symbol, unexpired as of the earliest EOD date."""
    books = Books(spark, data_dir)
    return filter_unexpired_instruments(
        books.instruments, books.trading_eod.agg(F.min("trade_date")).scalar()
    )


def filled_contract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded listing with its first and last fill times and instrument status."""
    books = Books(spark, data_dir)
    return summarize_contract_usage(books.fills, books.instruments)


def traded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active definitions of the symbols in each day's EOD entries."""
    books = Books(spark, data_dir)
    return listings_in_use(books.trading_eod, books.instruments)
