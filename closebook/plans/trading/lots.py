"""Realized PnL using FIFO lot matching, without replaying trades sequentially.

FIFO matches the n-th unit bought with the n-th unit sold, so each trade maps to an interval of its
side's cumulative quantity. At the end of a day, both sides are closed up to the smaller of the two
totals, and a trade is closed on the days whose closed intervals overlap its own.
Full histories are processed as hourly and daily aggregates. Offsets within an hour come from a
distributed running sum, so even a burst in one account and symbol does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from closebook.functions.amounts import exact_sum, is_sell, null_to_zero, total
from closebook.operators.joins import lookup
from closebook.operators.numbering import with_preceding_aggregates
from closebook.operators.picks import last_per_key
from closebook.operators.reshape import union_by_name
from closebook.plans.trading.fills import (
    POSITION_KEY,
    PRICE,
    QUANTITY,
    in_market_units,
    version_order,
)
from closebook.session import materialise
from closebook.sources.books import read_table

_POSITION_SIDE_KEY = (*POSITION_KEY, "sells")
_HOUR_KEY = ("trade_date", "hour")

# Sum costs as decimals so that closing a lot exactly offsets its opening cost.
_COST_TYPE = "decimal(38,12)"


def realized_pnl(fills: DataFrame) -> DataFrame:
    """Compute realized PnL and the open position per market, account, symbol and day traded.

    Uses the latest version of each trade, provided it has a price and a positive quantity.
    """
    trades = materialise(_trades(fills))
    hourly_totals = materialise(
        trades.groupBy(*_POSITION_SIDE_KEY, *_HOUR_KEY).agg(
            exact_sum(QUANTITY).alias("quantity")
        )
    )
    daily_positions = _compute_daily_positions(hourly_totals)
    costs = _costs_by_closing_day(
        trades, _build_lot_segments(hourly_totals, daily_positions)
    )

    opening = struct("trade_date", col("cost"), lit(False).alias("closes"))
    closing = struct(
        col("closed_on").alias("trade_date"), "cost", lit(True).alias("closes")
    )
    cost_flows = costs.select(*POSITION_KEY, inline(array(opening, closing)))
    cost, is_closing = col("cost"), col("closes")
    return (
        union_by_name(daily_positions, cost_flows.where(col("trade_date").isNotNull()))
        .groupBy(*POSITION_KEY, "trade_date")
        .agg(
            F.max("closed").alias("closed"),
            F.max("position").alias("position"),
            total(-cost, is_closing).alias("realized"),
            total(when(is_closing, -cost).otherwise(cost)).alias("cost"),
        )
        .select(
            *POSITION_KEY,
            "trade_date",
            in_market_units("closed").alias("closed_quantity"),
            col("realized").cast("double").alias("realized_pnl"),
            in_market_units("position").alias("position"),
            _running_sum(cost, POSITION_KEY, ["trade_date"])
            .cast("double")
            .alias("open_cost"),
        )
    )


def _trades(fills: DataFrame) -> DataFrame:
    trade_cols = [*POSITION_KEY, "tid", "trade_date", "fill_time", QUANTITY, PRICE]
    versions = fills.select(*trade_cols, "side", "feed", "insert_time")
    hour = expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', fill_time)").alias(
        "hour"
    )
    return (
        last_per_key(versions, ["tid"], version_order())
        .where((col(QUANTITY) > 0) & col(PRICE).isNotNull())
        .select(*trade_cols, is_sell().alias("sells"), hour)
    )


def _compute_daily_positions(hourly_totals: DataFrame) -> DataFrame:
    """Compute daily ``position``, ``closed`` quantity and cumulative closed quantity (``end``)."""
    sells = col("sells")
    window = Window.partitionBy(*POSITION_KEY).orderBy("trade_date")
    bought, sold = (
        _running_sum(col(side), POSITION_KEY, ["trade_date"]) for side in ("in", "out")
    )
    return (
        hourly_totals.groupBy(*POSITION_KEY, "trade_date")
        .agg(
            total("quantity", ~sells).alias("in"), total("quantity", sells).alias("out")
        )
        .withColumns({"position": bought - sold, "end": least(bought, sold)})
        .withColumn("closed", col("end") - null_to_zero(lag("end").over(window)))
        .drop("in", "out")
    )


def _build_lot_segments(
    hourly_totals: DataFrame, daily_positions: DataFrame
) -> DataFrame:
    """Split each side's cumulative quantity at hourly trading and daily closing boundaries.

    Each segment has one trading hour and one ``closed_on`` date, which is null if still open.
    ``start`` and ``end`` are quantity offsets from the beginning of that hour.
    """
    end = _running_sum(col("quantity"), _POSITION_SIDE_KEY, _HOUR_KEY)
    traded = struct(*_HOUR_KEY, (col("end") - col("quantity")).alias("start")).alias(
        "traded"
    )
    hour_bounds = hourly_totals.withColumn("end", end).select(
        *_POSITION_SIDE_KEY, "end", traded
    )
    both_sides = explode(lit([False, True])).alias("sells")
    day_bounds = daily_positions.where("closed > 0").select(
        *POSITION_KEY, both_sides, "end", col("trade_date").alias("closed_on")
    )

    desc_window = Window.partitionBy(*_POSITION_SIDE_KEY).orderBy(desc("end"))
    next_values = {
        name: last(name, True).over(desc_window) for name in ("traded", "closed_on")
    }
    return (
        union_by_name(hour_bounds, day_bounds)
        .withColumns(
            {**next_values, "start": null_to_zero(lead("end").over(desc_window))}
        )
        .where("start < end")
        .select(
            *_POSITION_SIDE_KEY,
            *(f"traded.{name}" for name in _HOUR_KEY),
            *(
                (col(name) - col("traded.start")).alias(name)
                for name in ("start", "end")
            ),
            "closed_on",
        )
    )


def _costs_by_closing_day(trades: DataFrame, segments: DataFrame) -> DataFrame:
    """Sum net cost (buys minus sells) per position, trade date and closing date."""
    keys = [*_POSITION_SIDE_KEY, *_HOUR_KEY]
    quantity = col(QUANTITY).cast("decimal(22,0)")
    with_offsets = with_preceding_aggregates(
        trades, keys, ["fill_time", "tid"], before=(F.sum, quantity)
    )
    offset = null_to_zero(col("before"))
    overlap = least(offset + quantity, "end") - greatest(offset, "start")
    cost = in_market_units(overlap) * col(PRICE) * when(col("sells"), -1).otherwise(1)
    return (
        lookup(with_offsets, segments, keys, "inner", overlap > 0)
        .groupBy(*POSITION_KEY, "trade_date", "closed_on")
        .agg(F.sum(cost).cast(_COST_TYPE).alias("cost"))
    )


def _running_sum(
    amount: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def realized_pnl_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily realized PnL and the cost basis of open lots per account and symbol."""
    return realized_pnl(read_table(spark, data_dir, "fills"))
