"""Gap detection for tick time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, when

from closebook.functions.amounts import null_to_zero
from closebook.functions.times import seconds_between, shift
from closebook.operators.numbering import with_preceding_aggregates
from closebook.operators.reshape import union_by_name
from closebook.operators.series import bucket_start
from closebook.session import materialise


def find_gaps(
    ticks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    threshold: timedelta,
    now: Column | None = None,
) -> DataFrame:
    """Return the ``gap_start`` and ``gap_end`` of each gap longer than ``threshold``, per series.

    The as-of time is the later of ``now`` and the latest tick of any series. A series whose last
    tick is more than ``threshold`` before then has an open gap: ``gap_end`` is null and
    ``gap_seconds`` is measured to the as-of time. ``run_start`` and ``run_ticks`` describe the
    contiguous run before a gap. Ticks with the same timestamp count once.

    A gap cannot fit inside a bucket of length ``threshold``, so ticks are pre-aggregated into
    buckets before sorting.
    """
    buckets = materialise(
        ticks.groupBy(*keys, bucket_start(time_col, threshold))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count_distinct(time_col),
        )
        .toDF(*keys, "bucket", "first", "last", "ticks")
    )
    # Append an empty sentinel bucket to each series so that open gaps are detected.
    as_of = buckets.agg(F.max("last")).scalar()
    as_of = as_of if now is None else greatest(as_of, now)
    with_sentinels = union_by_name(
        buckets, buckets.select(*keys).distinct().withColumn("first", as_of)
    )

    first_tick = col("first")
    is_open = col("ticks").isNull()
    gap_start = col("gap_start")
    gap_aggs = {"gap_start": (F.max, "last"), "seen": (F.sum, "ticks")}
    is_run_start = gap_start.isNull() | (first_tick > shift(gap_start, threshold))
    run_starts = with_preceding_aggregates(
        with_sentinels, keys, ["first", is_open], **gap_aggs
    ).where(is_run_start)
    run_aggs = {"run_start": (F.max, "first"), "seen_before": (F.max, "seen")}
    return (
        with_preceding_aggregates(
            materialise(run_starts.drop("sequence")), keys, ["first"], **run_aggs
        )
        .where(gap_start.isNotNull())
        .select(
            *keys,
            gap_start,
            when(~is_open, first_tick).alias("gap_end"),
            seconds_between(gap_start, first_tick).alias("gap_seconds"),
            "run_start",
            (col("seen") - null_to_zero("seen_before")).alias("run_ticks"),
        )
    )
