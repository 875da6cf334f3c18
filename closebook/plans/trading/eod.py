"""End-of-day positions from the trading system, and the backtest universe that they define."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from closebook.functions.amounts import exact_sum, from_nano
from closebook.functions.instruments import (
    instrument_kind,
    is_active_on,
    position_currency,
)
from closebook.operators.joins import Names, broadcast_lookup, filter_by_names
from closebook.operators.reshape import sort_with_balanced_ties
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.instruments import LISTING_KEY, with_definition
from closebook.sources.books import Books, read_table

BALANCE = "BALANCE"
BOOK_KEY = ("trade_date", "client", "endpoint", "account", "symbol")
POSITION_KEY = (*BOOK_KEY, "product")

# The daily_marks sources that price instruments, as opposed to currencies.
INSTRUMENT_SOURCES = ("venue", "settlement")
BACKTEST_START = date(2020, 1, 1)


def net_balances(
    trading_eod: DataFrame, keys: Sequence[str] = POSITION_KEY
) -> DataFrame:
    """Sum balance entries by ``keys`` into exact ``nano`` positions, dropping zero positions."""
    return (
        trading_eod.where(col("entry_type") == BALANCE)
        .groupBy(*keys)
        .agg(exact_sum("amount").alias("nano"))
        .where(col("nano") != 0)
    )


def coin_entries(trading_eod: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return balance entries denominated in the instrument's base coin, excluding cash legs."""
    balances = trading_eod.where(col("entry_type") == BALANCE)
    enriched = with_definition(balances, instruments, ["symbol_root"], how="inner")
    return enriched.where(col("product") == col("symbol_root"))


def to_whole_units(positions: DataFrame) -> DataFrame:
    """Replace ``nano`` with ``position`` in whole units. Apply last to keep all sums exact."""
    return positions.withColumn("position", from_nano("nano")).drop("nano")


def instrument_positions(trading_eod: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each account's positions in contracts.

    Expired instruments are dropped; instruments with no definition are kept.
    """
    keys = ["trade_date", "endpoint", "account", "symbol"]
    output_cols = ["instrument_type", "expiration_time", "is_linear"]
    lookup_cols = [
        *output_cols,
        "qty_multiplier",
        "currency_position",
        "currency_settlement",
    ]
    return (
        with_definition(net_balances(trading_eod, keys), instruments, lookup_cols)
        .where(is_active_on("trade_date"))
        .select(
            *keys,
            instrument_kind().alias("kind"),
            try_divide("nano", "qty_multiplier").alias("position"),
            *output_cols,
            position_currency().alias("underlying"),
        )
    )


def open_instruments(trading_eod: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the unexpired instruments with a non-zero firm-wide net position on each day."""
    lookup_cols = [
        "id",
        "exchange",
        "symbol_exch",
        "symbol_root",
        "instrument_type",
        "expiration_time",
        "is_linear",
        "is_active",
        "contract_size",
        "tick_size",
        "qty_multiplier",
    ]
    listings = net_balances(trading_eod, ["trade_date", *LISTING_KEY]).drop("nano")
    enriched = with_definition(listings, instruments, lookup_cols).where(
        is_active_on("trade_date")
    )
    return enriched.withColumnRenamed("id", "instrument_id")


def instrument_closes(daily_marks: DataFrame, start: date) -> DataFrame:
    """Return instrument closing prices on or after ``start``."""
    condition = col("source").isin(*INSTRUMENT_SOURCES) & (col("mark_date") >= start)
    return daily_marks.where(condition).select(
        *LISTING_KEY, "mark_id", "mark_date", "price"
    )


def price_history(
    books: Books, period: Period = ALL_DAYS, start: date = BACKTEST_START
) -> DataFrame:
    """Join :func:`open_instruments` to closing prices from ``start`` through each trade date.

    Instruments with a null ``instrument_type`` are excluded.
    """
    universe = open_instruments(books.during(period, "trading_eod"), books.instruments)
    closes = instrument_closes(
        books.daily_marks.where(period.reaches("mark_date")), start
    )
    typed_instruments = universe.where(col("instrument_type").isNotNull())
    as_of_condition = col("mark_date") <= col("trade_date")
    return broadcast_lookup(
        typed_instruments, closes, LISTING_KEY, "inner", as_of_condition
    ).select(
        "trade_date",
        "mark_id",
        instrument_kind().alias("kind"),
        *LISTING_KEY,
        "mark_date",
        col("price").alias("closing_price"),
    )


def extract_balances(
    trading_eod: DataFrame, clients: Names, accounts: Names, period: Period = ALL_DAYS
) -> DataFrame:
    """Return raw balance entries for the given clients and accounts, latest trade date first."""
    balances = trading_eod.where(
        (col("entry_type") == BALANCE) & period.includes("trade_date")
    )
    balances = filter_by_names(
        filter_by_names(balances, "client", clients), "account", accounts
    )
    sort_cols = [col("trade_date").desc(), "client", "symbol", "product"]
    return sort_with_balanced_ties(balances.drop("entry_type"), *sort_cols)


def trading_eod_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-zero end-of-day positions, netted across traders.

    Includes stale clients and accounts.
    """
    return to_whole_units(net_balances(read_table(spark, data_dir, "trading_eod")))


def eod_instrument_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all end-of-day positions in contracts, with their contract terms."""
    books = Books(spark, data_dir)
    return instrument_positions(books.trading_eod, books.instruments)


def backtest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's open instruments with their full contract terms."""
    books = Books(spark, data_dir)
    return open_instruments(books.trading_eod, books.instruments)


def backtest_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices up to each trade date for the instruments open on that date."""
    return price_history(Books(spark, data_dir))


def client_eod_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw balance entries in all asset accounts for every client that has traded."""
    books = Books(spark, data_dir)
    accounts = books.account_config.where(col("asset_label").isNotNull()).select(
        "account"
    )
    return extract_balances(books.trading_eod, books.fills.select("client"), accounts)
