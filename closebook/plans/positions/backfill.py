"""Crypto positions rebuilt from the backfilled trades alone, independent of the trading system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebook.functions.amounts import from_nano, signed_quantity
from closebook.operators.days import Calendar, running_totals
from closebook.operators.joins import broadcast_lookup
from closebook.operators.picks import first_per_key
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.fills import BACKFILL, QUANTITY, crypto_fills
from closebook.sources.books import Books


def backfilled_positions(
    fills: DataFrame, daily_marks: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute daily positions from cumulative backfilled trades, with the venue's closing price.

    Once an account has traded a symbol, it has a row on every later day, even if the position is flat.
    """
    position_key = ["account", "endpoint", "symbol"]
    daily_totals = (
        crypto_fills(fills)
        .where(col("feed") == BACKFILL)
        .groupBy(*position_key, "trade_date")
        .agg(F.sum(signed_quantity(QUANTITY)).alias("nano"))
    )
    positions = running_totals(
        daily_totals, position_key, "trade_date", {"nano": F.sum("nano")}
    ).select(
        calendar.each_day_in("valid_from", "valid_until").alias("report_day"),
        *position_key,
        from_nano("nano").alias("position"),
    )

    join_key = ["report_day", "endpoint", "symbol"]
    venue_closes = daily_marks.where(col("source") == "venue").selectExpr(
        "mark_date AS report_day",
        "endpoint",
        "symbol",
        "mark_id",
        "price AS closing_price",
    )
    closing_prices = first_per_key(venue_closes, join_key, ["mark_id"]).drop("mark_id")
    return broadcast_lookup(positions, closing_prices, join_key)


def backfilled_on_trading_days(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return :func:`backfilled_positions` for each day in ``period`` on which the firm traded."""
    trading_days = Calendar.of(books.during(period, "fills"), "trade_date")
    fill_history = books.fills.where(period.reaches("trade_date"))
    return backfilled_positions(
        fill_history, books.during(period, "daily_marks"), trading_days
    )


def backfill_cash_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions from cumulative backfilled trades for each day on which the firm traded."""
    return backfilled_on_trading_days(Books(spark, data_dir))
