"""Listed futures positions, aggregated from the full fill history because no system stores them."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, right, substring, upper

from closebook.functions.amounts import exact_sum, is_sell, signed_cost, total
from closebook.functions.instruments import futures_size
from closebook.functions.times import (
    at_time,
    cut_day,
    day_of,
    from_utc,
    midnight,
    to_utc,
)
from closebook.operators.days import Calendar, is_valid_on, running_totals
from closebook.operators.joins import broadcast_lookup, lookup
from closebook.operators.picks import first_per_key
from closebook.period import ALL_DAYS, DEFAULT_CUT, Period
from closebook.plans.market.derivative_marks import HOURLY, futures_marks_at
from closebook.plans.market.instants import parse_instants
from closebook.plans.trading.fills import FUTURES, PRICE, QUANTITY
from closebook.plans.trading.instruments import with_definition
from closebook.sources.books import Books, select_rules


def futures_fills(fills: DataFrame) -> DataFrame:
    """Filter to listed futures fills, whose quantities are whole contracts."""
    return fills.where(col("market") == FUTURES)


def aggregate_daily_trades(
    fills: DataFrame, cutoff: time = DEFAULT_CUT, per_trade_date: bool = False
) -> DataFrame:
    """Sum futures ``bought``, ``sold`` and ``cost`` per account, symbol and ``cut_day``."""
    group_key = (
        ["account", "symbol", "trade_date"] if per_trade_date else ["account", "symbol"]
    )
    return (
        futures_fills(fills)
        .groupBy(*group_key, cut_day("fill_time", cutoff).alias("cut_day"))
        .agg(
            exact_sum(QUANTITY, ~is_sell()).alias("bought"),
            exact_sum(QUANTITY, is_sell()).alias("sold"),
            total(signed_cost(QUANTITY, PRICE)).alias("cost"),
            F.max("fill_time").alias("as_of"),
            count("*").alias("fill_count"),
        )
    )


def positions_by_cut(trading: DataFrame) -> DataFrame:
    """Return each account's open futures at the daily cutoff, one row per validity interval.

    Running totals are computed over the output of :func:`aggregate_daily_trades`, so fills are read
    once regardless of the number of days.
    """
    aggregations = {name: F.sum(name) for name in ("bought", "sold", "cost")} | {
        "as_of": F.max("as_of")
    }
    return (
        running_totals(trading, ["account", "symbol"], "cut_day", aggregations)
        .withColumn("position", (col("bought") - col("sold")).cast("bigint"))
        .where(col("position") != 0)
    )


def settled_positions(
    books: Books, period: Period = ALL_DAYS, trading: DataFrame | None = None
) -> DataFrame:
    """Mark open futures positions to the settlement price on each day that has one.

    ``trading`` is an optional precomputed :func:`aggregate_daily_trades` result for the full history.
    An ``expiry_override`` rule corrects the expiry of all contracts with a given month code.
    """
    if trading is None:
        trading = aggregate_daily_trades(
            books.fills.where(period.spans("fill_time", None)), period.cut
        )
    is_settlement = (col("source") == "settlement") & col("price").isNotNull()
    settlements = books.daily_marks.where(
        period.includes("mark_date") & is_settlement
    ).select("symbol", col("mark_date").alias("eod_date"), "mark_id", "price")
    overrides = select_rules(books.report_rules, "expiry_override", "end_date")
    contracts = (
        first_per_key(settlements, ["symbol", "eod_date"], ["mark_id"])
        .transform(
            with_definition, books.instruments, ["expiration_time"], ["symbol"], "inner"
        )
        .withColumn("name", right("symbol", lit(2)))
        .transform(broadcast_lookup, overrides, ["name"])
    )
    position_history = positions_by_cut(trading)
    positions = broadcast_lookup(
        position_history, contracts, ["symbol"], "inner", is_valid_on("eod_date")
    )

    contract_size = futures_size("symbol")
    notional = col("position") * col("price") * contract_size
    entry_cost = col("cost") * contract_size
    return positions.select(
        "eod_date",
        "account",
        col("symbol").alias("instrument"),
        substring("symbol", 1, 3).alias("underlying"),
        coalesce(midnight("end_date"), "expiration_time").alias("expiration_time"),
        "as_of",
        "position",
        "price",
        notional.alias("notional"),
        entry_cost.alias("entry_cost"),
        (notional - entry_cost).alias("unrealized_pnl"),
    )


def positions_at_cut(
    fills: DataFrame,
    price_ticks: DataFrame,
    calendar: Calendar,
    cutoff: time = DEFAULT_CUT,
) -> DataFrame:
    """Return bought, sold and net contracts at each daily cutoff, priced from the intraday feeds."""
    position_history = positions_by_cut(
        aggregate_daily_trades(fills.withColumn("symbol", upper("symbol")), cutoff)
    )
    positions = position_history.withColumn(
        "report_day", calendar.each_day_in("valid_from", "valid_until")
    )
    instants = HOURLY
    if calendar.days and cutoff != time(cutoff.hour):
        instants = parse_instants(
            fills.sparkSession, [f"{day} {cutoff}" for day in calendar.days]
        )
    marks = (
        futures_marks_at(price_ticks, instants)
        .withColumn("report_day", day_of(from_utc("mark_time")))
        .where(col("mark_time") == to_utc(at_time("report_day", cutoff)))
        .select("report_day", "symbol", col("price").alias("mark_price"))
    )
    return lookup(positions, marks, ["report_day", "symbol"]).select(
        "report_day",
        "account",
        "symbol",
        col("bought").cast("bigint").alias("long_quantity"),
        col("sold").cast("bigint").alias("short_quantity"),
        "position",
        "mark_price",
        (col("position") * col("mark_price")).alias("notional"),
    )


def held_on_trading_days(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return :func:`positions_at_cut` for each day in ``period`` on which the firm traded."""
    trading_days = Calendar.of(books.during(period, "fills"), "trade_date")
    fill_history = books.fills.where(period.spans("fill_time", None))
    ticks = books.during(period.widened(1), "price_ticks")
    return positions_at_cut(fill_history, ticks, trading_days, period.cut)


def futures_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed futures positions marked to each day's settlement price."""
    return settled_positions(Books(spark, data_dir))


def futures_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bought, sold and net futures contracts at each trading day's cutoff."""
    return held_on_trading_days(Books(spark, data_dir))
