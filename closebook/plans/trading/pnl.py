"""PnL, fees and funding per book, and reconciliation of position changes against fills.

A book is one client's holding of one symbol in one account at one endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_distinct, lit, when

from closebook.functions.amounts import (
    NANO_PER_UNIT,
    exact_sum,
    from_nano,
    is_sell,
    null_to_zero,
    signed_quantity,
)
from closebook.functions.instruments import is_active_on, is_derivative
from closebook.functions.text import null_to_empty
from closebook.operators.days import previous_day_value
from closebook.operators.joins import broadcast_lookup, flag_listed
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.eod import (
    BALANCE,
    BOOK_KEY,
    INSTRUMENT_SOURCES,
    coin_entries,
)
from closebook.plans.trading.fills import BACKFILL, FUTURES, QUANTITY, crypto_fills
from closebook.plans.trading.instruments import with_definition
from closebook.sources.books import Books

# Maps each output column to the entry_type it aggregates.
ENTRY_TYPES = {
    "eod_position": BALANCE,
    "pnl": "PNL",
    "fee": "FEE",
    "funding": "FUNDING",
    "delta_offset": "DELTA_OFFSET",
    "quantity_by_price": "QUANTITYxPRICE",
    "quantity_over_price": "QUANTITY/PRICE",
}

# Endpoints whose accounts never have a balance in the operations ledger.
OFF_LEDGER_ENDPOINTS = ("FEE", "FUND", "LEND", "REBATE", "REWARD", "YIELD", "MERF")

DUST_THRESHOLD_NANO = 10


def pivot_open_positions(trading_eod: DataFrame) -> DataFrame:
    """Pivot entry types to whole-unit columns per day and book, excluding dust positions."""
    entry_type = col("entry_type")
    pivoted = trading_eod.groupBy(*BOOK_KEY).agg(
        null_to_empty(F.max(when(entry_type == BALANCE, col("product")))).alias(
            "position_currency"
        ),
        null_to_empty(F.max(when(entry_type == "PNL", col("product")))).alias(
            "pnl_currency"
        ),
        *(
            exact_sum("amount", entry_type == kind).alias(name)
            for name, kind in ENTRY_TYPES.items()
        ),
    )
    open_positions = pivoted.where(F.abs("eod_position") > DUST_THRESHOLD_NANO)
    return open_positions.withColumns({name: from_nano(name) for name in ENTRY_TYPES})


def pnl_by_type(trading_eod: DataFrame, eod_balances: DataFrame) -> DataFrame:
    """Return open positions for accounts with a nonzero ledger balance or off-ledger endpoint."""
    funded = eod_balances.where(col("balance") != 0).withColumnRenamed(
        "date_utc", "trade_date"
    )
    return (
        flag_listed(
            pivot_open_positions(trading_eod),
            funded,
            ["trade_date", "account"],
            "funded",
        )
        .where(col("funded") | col("endpoint").isin(*OFF_LEDGER_ENDPOINTS))
        .drop("funded")
    )


def pnl_attribution(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Enrich open positions with contract terms, daily backfill totals, closing price and notional.

    Entries, fills and closing prices are each aggregated to one row per key before joining. A
    position without a closing price is treated as cash, so its notional equals its quantity.
    """
    fill_stats = (
        crypto_fills(books.during(period, "fills"))
        .where(col("feed") == BACKFILL)
        .groupBy(*BOOK_KEY)
        .agg(
            count_distinct("tid").alias("txn_count"),
            from_nano(exact_sum(QUANTITY, ~is_sell())).alias("long_quantity"),
            from_nano(-exact_sum(QUANTITY, is_sell())).alias("short_quantity"),
        )
    )
    closing_prices = (
        books.during(period, "daily_marks")
        .where(col("source").isin(*INSTRUMENT_SOURCES))
        .groupBy(col("mark_date").alias("trade_date"), "symbol")
        .agg(avg("price").alias("closing_price"))
    )
    contracts = books.instruments.where(is_derivative() & (col("is_active") == 1))
    return (
        pivot_open_positions(books.during(period, "trading_eod"))
        .join(fill_stats, list(BOOK_KEY), "left")
        .transform(with_definition, contracts, ["instrument_type", "expiration_time"])
        .where(is_active_on("trade_date"))
        .transform(broadcast_lookup, closing_prices, ["trade_date", "symbol"])
        .select(
            *BOOK_KEY,
            null_to_empty("instrument_type").alias("instrument_type"),
            col("expiration_time").alias("expiry"),
            "txn_count",
            "long_quantity",
            "short_quantity",
            "eod_position",
            "pnl",
            "fee",
            "funding",
            "closing_price",
            (col("eod_position") * coalesce("closing_price", lit(1.0))).alias(
                "notional"
            ),
        )
    )


def unexplained_moves(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return books whose day-over-day coin position change differs from that day's net fills.

    Trades are deduplicated within and across feeds. The comparison is exact.
    """
    partition_keys = [name for name in BOOK_KEY if name != "trade_date"]
    position_changes = (
        coin_entries(
            books.during(period.with_days_before(), "trading_eod"), books.instruments
        )
        .groupBy(*BOOK_KEY)
        .agg(exact_sum("amount").alias("nano"))
        .withColumn(
            "moved",
            col("nano") - previous_day_value("nano", partition_keys, "trade_date"),
        )
        .where(col("moved").isNotNull() & period.includes("trade_date"))
    )
    nano_factor = when(col("market") == FUTURES, NANO_PER_UNIT).otherwise(1)
    net_fills = (
        books.during(period, "fills")
        .select(*BOOK_KEY, "tid", "market", "side", QUANTITY)
        .distinct()
        .groupBy(*BOOK_KEY)
        .agg(F.sum(signed_quantity(QUANTITY) * nano_factor).alias("traded"))
    )
    position_delta = col("moved")
    traded_quantity = null_to_zero("traded")
    return (
        position_changes.join(net_fills, list(BOOK_KEY), "left")
        .where(position_delta != traded_quantity)
        .select(
            *BOOK_KEY,
            from_nano(position_delta).alias("moved"),
            from_nano(traded_quantity).alias("traded"),
            from_nano(position_delta - traded_quantity).alias("unexplained"),
        )
    )


def client_pnl_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily position, PnL, fees and funding per client and symbol for active accounts."""
    books = Books(spark, data_dir)
    return pnl_by_type(books.trading_eod, books.eod_balances)


def client_pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily open positions per client with terms, volume, closing price and notional."""
    return pnl_attribution(Books(spark, data_dir))


def fills_vs_eod_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily position changes that do not reconcile with that day's fills."""
    return unexplained_moves(Books(spark, data_dir))
