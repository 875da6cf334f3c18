"""Time series operators: bucketing, OHLC resampling, grid matching and alignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    window,
)

from closebook.functions import ColumnOrName
from closebook.functions.times import MICROSECOND, shift, time_at_micros

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def bucket_start(time_col: ColumnOrName, interval: timedelta) -> Column:
    """Return the start of a timestamp's bucket. Selecting it drops rows with a null timestamp."""
    return window(time_col, f"{interval // MICROSECOND} microseconds")["start"]


def resample(
    ticks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    price_col: str,
    interval: timedelta,
) -> DataFrame:
    """Resample ticks into one OHLC bar per key and ``bucket_start``, omitting empty buckets.

    A bar has ``open_price``, ``high_price``, ``low_price``, ``close_price``, ``avg_price`` and
    ``tick_count``; Spark computes only those selected downstream. Timestamp ties are broken by
    price, so the result does not depend on row order.
    """
    tick = struct(time_col, price_col)
    return (
        ticks_df.select(
            *keys,
            time_col,
            price_col,
            bucket_start(time_col, interval).alias("bucket_start"),
        )
        .groupBy(*keys, "bucket_start")
        .agg(
            F.min(tick)[price_col].alias("open_price"),
            F.max(price_col).alias("high_price"),
            F.min(price_col).alias("low_price"),
            F.max(tick)[price_col].alias("close_price"),
            avg(price_col).alias("avg_price"),
            count("*").alias("tick_count"),
        )
    )


def align_series(
    series_df: DataFrame,
    time_col: str,
    name_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot series into columns, keeping only the timestamps common to all of them.

    ``series_df`` has one row per ``name_col`` and ``time_col``; ``aliases`` maps series names to
    output column names. A single aggregation avoids a join per series.
    """
    pivot_exprs = [
        F.max(when(col(name_col) == series_name, col(value_col))).alias(alias)
        for series_name, alias in aliases.items()
    ]
    selected_df = series_df.where(col(name_col).isin(*aliases))
    return selected_df.groupBy(time_col).agg(*pivot_exprs).dropna()


def match_to_grid(
    df: DataFrame,
    time_col: str,
    interval: timedelta,
    before: timedelta,
    after: timedelta,
    to: str,
) -> DataFrame:
    """Match rows to the instants of a regular time grid, storing each instant in column ``to``.

    A row matches an instant if its timestamp is in ``[instant - before, instant + after]``.
    The instants are computed from the row, which avoids a join with the grid.
    """
    earliest = shift(
        bucket_start(shift(time_col, -after - MICROSECOND), interval), interval
    )
    candidates = [
        shift(to, n * interval) for n in range((before + after) // interval + 1)
    ]
    paired_df = df.withColumn(to, earliest)
    if len(candidates) > 1:
        paired_df = paired_df.withColumn(to, explode(array(*candidates)))
    return paired_df.where(col(to) <= shift(time_col, before))


@dataclass(frozen=True)
class Grid:
    """A time grid of instants at a regular interval."""

    every: timedelta

    def near(
        self, df: DataFrame, time_col: str, before: timedelta, after: timedelta
    ) -> DataFrame:
        """Match rows to each ``instant`` within the tolerance; see :func:`match_to_grid`."""
        return match_to_grid(df, time_col, self.every, before, after, "instant")


@dataclass(frozen=True)
class Instants:
    """A small set of explicit instants, in epoch microseconds, usable in place of a grid."""

    micros: tuple[int, ...]

    def near(
        self, df: DataFrame, time_col: str, before: timedelta, after: timedelta
    ) -> DataFrame:
        """Match rows like :meth:`Grid.near`. The overall time range is pushed down to the scan."""

        def in_range(first: Column, last: Column) -> Column:
            return col(time_col).between(shift(first, -before), shift(last, after))

        instants = [time_at_micros(lit(micros)) for micros in sorted(self.micros)]
        matched_instants = F.filter(
            array(*instants), lambda instant: in_range(instant, instant)
        )
        in_range_df = df.where(in_range(instants[0], instants[-1]))
        return in_range_df.withColumn("instant", explode(matched_instants))
