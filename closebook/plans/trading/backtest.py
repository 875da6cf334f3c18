"""Backtest each client's end-of-day positions against historical closing prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, min_by

from closebook.functions.amounts import from_nano
from closebook.operators.joins import broadcast_lookup, keep_listed
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.eod import (
    BACKTEST_START,
    coin_entries,
    instrument_closes,
    net_balances,
    open_instruments,
)
from closebook.plans.trading.instruments import LISTING_KEY
from closebook.sources.books import Books


def backtest(
    books: Books, period: Period = ALL_DAYS, start: date = BACKTEST_START
) -> DataFrame:
    """Compute total PnL, worst daily PnL and max drawdown of coin positions per day and client.

    Positions are repartitioned by day and client before the join to price changes, so the join's
    fan-out is aggregated without another shuffle. They are netted per listing first, so each day
    and client yields at most one row per closing price, regardless of the number of entries.
    """
    keys = ["trade_date", "client"]
    entries = books.during(period, "trading_eod")
    universe = open_instruments(entries, books.instruments).where(
        "instrument_type IS NOT NULL"
    )
    as_of_condition = col("mark_date") <= col("trade_date")
    price_changes = _price_changes(
        books.daily_marks.where(period.reaches("mark_date")), start
    )
    daily_pnl = (
        net_balances(coin_entries(entries, books.instruments), [*keys, *LISTING_KEY])
        .transform(keep_listed, universe, ["trade_date", *LISTING_KEY])
        .repartition(*keys)
        .transform(
            broadcast_lookup, price_changes, LISTING_KEY, "inner", as_of_condition
        )
        .groupBy(*keys, "mark_date")
        .agg(F.sum(from_nano("nano") * col("change")).alias("pnl"))
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("mark_date")
    peak = greatest(F.max("running").over(cumulative_window), lit(0.0))
    return (
        daily_pnl.withColumn("running", F.sum("pnl").over(cumulative_window))
        .withColumn("drawdown", peak - col("running"))
        .groupBy(*keys)
        .agg(
            count("*").alias("day_count"),
            F.sum("pnl").alias("total_pnl"),
            F.min("pnl").alias("worst_day_pnl"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _price_changes(daily_marks: DataFrame, start: date) -> DataFrame:
    """Compute changes from the previous available close, using each day's first positive price."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("mark_date")
    return (
        instrument_closes(daily_marks, start)
        .where(col("price") > 0)
        .groupBy(*LISTING_KEY, "mark_date")
        .agg(min_by("price", "mark_id").alias("price"))
        .withColumn("change", col("price") - lag("price").over(listing_window))
        .where(col("change").isNotNull())
    )


def backtest_client_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every client's end-of-day positions, held constant over their price history."""
    return backtest(Books(spark, data_dir))
