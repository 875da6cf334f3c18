"""Build the daily position file from derivatives, listed futures, balances, loans and cash."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from closebook.functions.accounts import balance_class, holding_account, is_unrealized
from closebook.functions.amounts import normalize_negative_zero
from closebook.functions.instruments import LISTED_FUTURE
from closebook.functions.times import at_time, to_utc
from closebook.operators.days import Calendar
from closebook.operators.joins import lookup, replace_aliases
from closebook.plans.positions.futures import settled_positions
from closebook.plans.positions.snapshots import net_open_positions
from closebook.plans.valuation.balances import CASH_ACCOUNTS, build_balance_summary
from closebook.plans.valuation.cash import rollback_days
from closebook.plans.valuation.holdings import Holdings
from closebook.session import materialise
from closebook.sources.books import Books, select_rules

MAX_FUTURES_ROLLBACK_DAYS = 6

POSITION_COLUMNS = {
    "report_day": "date",
    "utc_timestamp": "timestamp_ntz",
    "exchange": "string",
    "account": "string",
    "instrument": "string",
    "position": "double",
    "notional": "double",
    "mark_price": "double",
    "unrealized_pnl": "double",
    "instrument_type": "string",
    "expiration_time": "timestamp_ntz",
    "is_linear": "int",
    "underlying": "string",
}
POSITION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in POSITION_COLUMNS.items()
)


@dataclass(frozen=True)
class OpenPositions:
    """Venue derivatives and listed futures in the position file schema.

    ``futures_days`` maps each ``report_day`` to the settlement date used for its futures
    (``used_date``) and their age (``rollback_days``). Both are null if the rollback window has
    no settled futures.
    """

    rows: DataFrame
    futures_days: DataFrame


def open_positions(
    holdings: Holdings,
    futures_trading: DataFrame | None = None,
    futures_pnl: bool = False,
) -> OpenPositions:
    """Return the open derivative positions for each report day.

    Futures don't settle on weekends or during outages, so each day uses the latest settlement date
    within six days, timestamped at that date's cutoff. Their unrealized PnL is reported as 0 unless
    ``futures_pnl`` is set, because the broker's total equity already includes it. If provided, the
    precomputed daily totals in ``futures_trading`` are used instead of the fills.
    """
    books = holdings.books
    period = holdings.period
    calendar = holdings.calendar

    def get_cutoff_utc(date_col: str) -> Column:
        return to_utc(at_time(date_col, period.cut))

    # Materialise once so that collecting the settlement dates doesn't rescan all fills.
    lookback_period = period.with_days_before(MAX_FUTURES_ROLLBACK_DAYS)
    settled = materialise(settled_positions(books, lookback_period, futures_trading))
    used_date = Calendar.of(settled, "eod_date").latest_by(
        "report_day", MAX_FUTURES_ROLLBACK_DAYS
    )
    days = calendar.to_frame(books.spark).withColumn("used_date", used_date)
    matched = lookup(
        settled, days.toDF("report_day", "eod_date"), ["eod_date"], "inner"
    )
    futures = matched.withColumns(
        {
            "utc_timestamp": get_cutoff_utc("eod_date"),
            "exchange": lit(CASH_ACCOUNTS["broker"]),
            "mark_price": col("price"),
            "unrealized_pnl": col("unrealized_pnl") if futures_pnl else lit(0),
            "instrument_type": lit(LISTED_FUTURE),
            "is_linear": lit(1),
        }
    )
    venue_positions = (
        net_open_positions(books, period)
        .where(calendar.contains("report_day"))
        .withColumn("utc_timestamp", get_cutoff_utc("report_day"))
    )
    return OpenPositions(
        rows=_cast_to_position_schema(venue_positions).union(
            _cast_to_position_schema(futures)
        ),
        futures_days=days.select("*", rollback_days()),
    )


def build_position_file(
    derivatives: DataFrame, summary: DataFrame, report_rules: DataFrame
) -> DataFrame:
    """Union open positions with a balance summary, treating each balance as a currency position."""
    exchange_aliases = select_rules(report_rules, "endpoint_exchange", "target")
    balances = replace_aliases(summary, "endpoint", exchange_aliases).withColumns(
        {
            "report_day": col("date_utc"),
            "utc_timestamp": col("as_of_utc"),
            "exchange": col("endpoint"),
            "instrument": col("currency"),
            "position": col("balance"),
            "mark_price": normalize_negative_zero(try_divide("notional", "balance")),
            "unrealized_pnl": when(is_unrealized(), col("notional")).otherwise(0),
            "instrument_type": balance_class(
                "account", "account_type", "balance_type", "balance"
            ),
            "expiration_time": col("as_of_utc"),
            "is_linear": lit(1),
            "underlying": col("currency"),
        }
    )
    return derivatives.union(_cast_to_position_schema(balances))


def all_positions(holdings: Holdings) -> DataFrame:
    """Build the position file for each report day directly from the source tables."""
    derivatives = open_positions(holdings).rows
    return build_position_file(
        derivatives, build_balance_summary(holdings), holdings.books.report_rules
    )


def net_positions_by_account(positions: DataFrame) -> DataFrame:
    """Aggregate positions by account and instrument, net of the account's margin loans."""
    account = holding_account("account").alias("account")
    return positions.groupBy("report_day", "exchange", account, "instrument").agg(
        F.sum("position").alias("position"),
        F.sum("notional").alias("notional"),
        count("*").alias("row_count"),
    )


def instrument_marks(positions: DataFrame) -> DataFrame:
    """Aggregate mark prices and unrealized PnL by report day and instrument.

    Marks can differ across accounts because they are priced at slightly different times.
    """
    return positions.groupBy("report_day", "instrument").agg(
        avg("mark_price").alias("mean_mark"),
        F.min("mark_price").alias("min_mark"),
        F.max("mark_price").alias("max_mark"),
        F.sum("unrealized_pnl").alias("unrealized_pnl"),
        count("*").alias("row_count"),
    )


def exchange_totals(positions: DataFrame) -> DataFrame:
    """Sum signed notional by report day and exchange."""
    return positions.groupBy("report_day", "exchange").agg(
        F.sum("notional").alias("notional"), count("*").alias("row_count")
    )


def _cast_to_position_schema(df: DataFrame) -> DataFrame:
    casts = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in POSITION_COLUMNS.items()
    ]
    return df.selectExpr(*casts)


def nav_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances and open positions by exchange for every report day."""
    return exchange_totals(all_positions(Holdings(Books(spark, data_dir))))


def futures_rollback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement date used for each report day's listed futures."""
    return open_positions(Holdings(Books(spark, data_dir))).futures_days
