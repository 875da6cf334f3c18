"""Open positions with their validity intervals (spans) in Chicago time.

Intervals are half-open: ``[valid_from, valid_to)``. A null ``valid_to`` means open-ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from closebook.functions.amounts import is_material, signed_quantity
from closebook.functions.times import MICROSECOND, shift
from closebook.operators.joins import lookup
from closebook.operators.numbering import with_preceding_aggregates
from closebook.operators.reshape import union_by_name
from closebook.plans.positions.futures import futures_fills
from closebook.plans.positions.snapshots import (
    CUT_TOLERANCE,
    MIN_POSITION_SIZE,
    net_long_short,
    explode_position_entries,
)
from closebook.plans.trading.fills import FUTURES, QUANTITY
from closebook.session import materialise

VENUE = "venue"
SPAN_SCHEMA = """kind string, account string, instrument string, valid_from timestamp_ntz,
                 valid_to timestamp_ntz, position double"""


def venue_spans(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's net positions with the interval of cutoff times that would select it.

    A cutoff selects an account's earliest snapshot within the tolerance, so the previous snapshot
    can shorten the interval even if it is empty. Account names keep their original case.
    """
    before, after = CUT_TOLERANCE
    keys = ["spelled", "snapshot_time"]
    snapshot_ts = col("snapshot_time")
    snapshots = snapshots.withColumn("spelled", col("account"))
    times = materialise(snapshots.select(*keys).distinct())
    times = with_preceding_aggregates(
        times, ["spelled"], [snapshot_ts], previous=(F.max, snapshot_ts)
    )
    positions = (
        explode_position_entries(snapshots, *keys)
        .groupBy(*keys, "symbol")
        .agg(net_long_short("quantity").alias("position"))
        .where(is_material("position", MIN_POSITION_SIZE))
    )
    valid_from = greatest(
        shift(snapshot_ts, -after), shift("previous", before + MICROSECOND)
    )
    return lookup(positions, times, keys).select(
        lit(VENUE).alias("kind"),
        col("spelled").alias("account"),
        col("symbol").alias("instrument"),
        valid_from.alias("valid_from"),
        shift(snapshot_ts, before + MICROSECOND).alias("valid_to"),
        "position",
    )


def futures_spans(fills: DataFrame) -> DataFrame:
    """Return the intervals in which an account's position in a future is constant and non-zero.

    Simultaneous fills that net to zero do not split an interval, and expiry does not close one.
    """
    keys = ["account", "instrument"]
    changes = materialise(
        futures_fills(fills)
        .groupBy("account", col("symbol").alias("instrument"), "fill_time")
        .agg(F.sum(signed_quantity(QUANTITY)).alias("change"))
        .where(col("change") != 0)
    )
    agg_specs = {"valid_from": (F.max, "fill_time"), "position": (F.sum, "change")}
    closed_spans = with_preceding_aggregates(changes, keys, ["fill_time"], **agg_specs)
    open_span_aggs = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in agg_specs.items()
    )
    return (
        union_by_name(closed_spans, changes.groupBy(*keys).agg(*open_span_aggs))
        .where(col("position") != 0)
        .select(
            lit(FUTURES).alias("kind"),
            *keys,
            "valid_from",
            col("fill_time").alias("valid_to"),
            col("position").cast("double"),
        )
    )
