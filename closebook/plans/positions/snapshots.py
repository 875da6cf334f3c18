"""Venue derivative positions, from the risk system's snapshots."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    upper,
)

from closebook.functions.amounts import is_material, total
from closebook.functions.instruments import is_derivative, risk_currency
from closebook.functions.text import finite_or_null, parse_symbol_map, symbol_value
from closebook.functions.times import at_time, cut_day, shift
from closebook.operators.joins import broadcast_lookup
from closebook.operators.picks import keep_earliest
from closebook.period import ALL_DAYS, Period
from closebook.sources.books import Books, read_table

# Maximum time (before, after) the cutoff within which a snapshot is eligible for that cutoff.
CUT_TOLERANCE = (timedelta(minutes=5), timedelta(minutes=10))
MIN_POSITION_SIZE = 0.000001

CONTRACT_TERMS = ("instrument_type", "expiration_time", "is_linear", "underlying")


def explode_position_entries(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each snapshot into one typed row per ``side`` and ``symbol``.

    ``passthrough_cols`` are copied to each row. Each map is parsed once, and Spark prunes the maps
    whose values are not selected.
    """

    def parse_side_map(suffix: str) -> Column:
        return parse_symbol_map(
            expr(f"if(side = 'long', long_{suffix}, short_{suffix})")
        )

    with_marks = snapshots.withColumn("marks", parse_symbol_map("mark_prices"))
    sides = with_marks.withColumn("side", explode(lit(["long", "short"]))).select(
        upper("account").alias("account"),
        upper("exchange").alias("exchange"),
        *passthrough_cols,
        "side",
        parse_side_map("positions").alias("quantities"),
        parse_side_map("positions_notional").alias("notionals"),
        parse_side_map("unrealized_pnls").alias("pnls"),
        "marks",
    )
    # An inner explode would make Spark parse each map again to filter out the empty ones.
    entries = sides.select(
        "*", posexplode_outer("quantities.symbols").alias("place", "symbol")
    )
    return entries.select(
        "account",
        "exchange",
        *passthrough_cols,
        "side",
        "symbol",
        finite_or_null(get("quantities.numbers", "place")).alias("quantity"),
        symbol_value("notionals", "symbol").alias("notional"),
        symbol_value("pnls", "symbol").alias("unrealized_pnl"),
        symbol_value("marks", "symbol").alias("mark_price"),
    ).where(col("quantity").isNotNull())


def net_long_short(amount_col: str) -> Column:
    """Subtract total shorts from total longs.

    Uses absolute values because the sign convention for shorts varies by venue.
    """
    is_long = col("side") == "long"
    return total(F.abs(amount_col), is_long) - total(F.abs(amount_col), ~is_long)


def net_open_positions(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return net positions by account and instrument at each daily cutoff, with contract terms.

    Uses each account's earliest snapshot within the cutoff tolerance. Snapshots are selected
    before any map is parsed.
    """
    before, after = CUT_TOLERANCE
    eligible_snapshots = (
        books.position_snapshots.where(period.spans("snapshot_time", 1, 1))
        .withColumn("report_day", cut_day(shift("snapshot_time", -after), period.cut))
        .where(period.includes("report_day"))
        .where(
            col("snapshot_time") >= shift(at_time("report_day", period.cut), -before)
        )
    )
    first_snapshots = keep_earliest(
        eligible_snapshots, ["report_day", "account"], "snapshot_time"
    )
    positions = (
        explode_position_entries(first_snapshots, "report_day")
        .groupBy("report_day", "exchange", "account", col("symbol").alias("instrument"))
        .agg(
            net_long_short("quantity").alias("position"),
            net_long_short("notional").alias("notional"),
            F.max("mark_price").alias("mark_price"),
            total("unrealized_pnl").alias("unrealized_pnl"),
        )
        .where(is_material("position", MIN_POSITION_SIZE))
    )
    return _with_active_contract(positions, books.instruments, period.cut)


def _with_active_contract(
    positions: DataFrame, instruments: DataFrame, cutoff: time
) -> DataFrame:
    """Add the terms of the latest listing that has not expired by the position's cutoff."""
    newest_first = sort_array(collect_list(struct("id", *CONTRACT_TERMS)), asc=False)
    listings = (
        instruments.where(is_derivative())
        .withColumn("underlying", risk_currency())
        .groupBy(upper("exchange").alias("exchange"), col("symbol").alias("instrument"))
        .agg(newest_first.alias("listings"))
    )
    cutoff_time = at_time("report_day", cutoff)
    unexpired = F.filter(
        "listings", lambda listing: listing["expiration_time"] >= cutoff_time
    )
    return (
        broadcast_lookup(positions, listings, ["exchange", "instrument"])
        .withColumn("contract", get(unexpired, 0))
        .select(*positions.columns, *(f"contract.{term}" for term in CONTRACT_TERMS))
    )


def snapshot_position_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all position snapshots into one row per side and symbol."""
    return explode_position_entries(
        read_table(spark, data_dir, "position_snapshots"), "snapshot_time"
    )


def net_open_positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net derivative positions at the daily 16:00 Chicago cutoff."""
    return net_open_positions(Books(spark, data_dir))
