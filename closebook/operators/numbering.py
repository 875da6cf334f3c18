"""Per-key row numbers and running aggregates that handle skewed keys.

A plain window would shuffle all rows of a key into one partition. Instead, rows are sorted globally
and only one partial aggregate per key and partition is accumulated. Null is a valid key and sorts
first. Sorting scans the input twice, so materialise it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from closebook.functions import ColumnOrName, as_column
from closebook.operators.joins import lookup
from closebook.operators.reshape import sort_with_balanced_ties, union_by_name
from closebook.session import materialise

# (function, input column). The function is F.sum, F.min or F.max, which can merge partial results.
RunningAggregate = tuple[Callable[[str], Column], ColumnOrName]


def with_row_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its key and the key's row count as ``width``."""
    sequenced = _with_sequence_ids(rows, keys, order)
    key_window = Window.partitionBy(*keys)
    count = col("_count")
    preceding_count = F.sum(count).over(key_window.orderBy("_task")) - count
    offsets = (
        sequenced.groupBy(*keys, "_task")
        .agg(F.count("*").alias("_count"), F.min("_row").alias("_first"))
        .select(
            *keys,
            "_task",
            (preceding_count - col("_first")).alias("_shift"),
            F.sum(count).over(key_window).alias("_width"),
        )
    )
    return (
        lookup(sequenced, offsets, [*keys, "_task"], nulls_match=True)
        .withColumns({"position": col("_row") + col("_shift"), "width": col("_width")})
        .drop("_task", "_row", "_shift", "_width")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **folds: RunningAggregate,
) -> DataFrame:
    """Add each aggregate in ``folds`` over the key's preceding rows; null for its first row.

    Also adds a ``sequence`` column that is unique and increases in sort order, but has gaps.
    """

    def aggregate_preceding(rows: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {n: agg_fn(n).over(preceding) for n, (agg_fn, _) in folds.items()}
        )

    input_cols = {name: as_column(value) for name, (_, value) in folds.items()}
    sequenced = _with_sequence_ids(rows, keys, order).withColumns(input_cols)
    partial_aggs = (agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items())
    partition_totals = sequenced.groupBy(*keys, "_task").agg(*partial_aggs)
    # Prepend a seed row per key and partition that holds the aggregates of all earlier partitions.
    seed_rows = aggregate_preceding(
        partition_totals, Window.partitionBy(*keys).orderBy("_task")
    )
    seeded = union_by_name(sequenced, seed_rows.dropna(how="all", subset=list(folds)))
    result = aggregate_preceding(
        seeded, Window.partitionBy(*keys, "_task").orderBy("_row")
    )
    return (
        result.where("_row IS NOT NULL")
        .drop("_task")
        .withColumnRenamed("_row", "sequence")
    )


def _with_sequence_ids(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows, add partition ids and increasing row ids, and materialise to keep both stable."""
    id_cols = {"_task": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialise(
        sort_with_balanced_ties(rows, *keys, *order).withColumns(id_cols)
    )
