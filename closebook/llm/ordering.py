"""Exact running totals over a whole table, without shuffling it into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    get,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

_RANGES_PER_PARTITION = 8


def bisect_right_index(value: Column, sorted_values: Sequence) -> Column:
    """Count the ``sorted_values`` that are at most ``value`` using binary search; 0 for null."""
    if not sorted_values:
        return lit(0)
    sorted_array = lit(list(sorted_values))
    strides = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return index + when(
            get(sorted_array, index + stride - 1) <= value, stride
        ).otherwise(0)

    return aggregate(strides, lit(0), advance)


@dataclass(frozen=True)
class RangePartitions:
    """Range partition boundaries for ``key``, with each weight's prefix sum before every range.

    Computing these needs only the key and weight columns. The full rows are then shuffled once,
    to add the running totals.
    """

    key: str
    fences: list
    offsets: dict[str, list[int]]

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, weight_cols: Sequence[str]
    ) -> RangePartitions:
        """Choose range boundaries by weighted hash sampling and compute each range's offsets.

        The running totals do not depend on which boundaries are chosen.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        measures = [lit(1), *map(col, weight_cols)]
        grand_totals = df.agg(*map(F.sum, measures)).first()
        weight_fraction = greatest(
            *(value / (total or 1) for value, total in zip(measures, grand_totals))
        )
        uniform_hash = xxhash64(key) / 2.0**64 + 0.5
        sampled = df.where(
            uniform_hash < weight_fraction * _RANGES_PER_PARTITION * num_partitions
        )
        boundaries = sampled.agg(sort_array(collect_set(key))).first()[0]
        range_totals = df.groupBy(
            bisect_right_index(col(key), boundaries).alias("range")
        )
        range_totals = range_totals.agg(
            *(F.sum(name).alias(name) for name in weight_cols)
        ).collect()
        offsets = {}
        for name in weight_cols:
            sum_by_range = {row["range"]: row[name] for row in range_totals}
            sums = (
                sum_by_range.get(range_id, 0) for range_id in range(len(boundaries) + 1)
            )
            offsets[name] = list(accumulate(sums, initial=0))
        return cls(key, boundaries, offsets)

    def total(self, weight_col: str) -> int:
        """Return the sum of a weight column over the whole table."""
        return self.offsets[weight_col][-1]

    def with_totals_before(self, df: DataFrame) -> DataFrame:
        """Add ``<weight>_before``, each weight's exclusive running total, to the measured rows."""
        df = df.withColumn("range", bisect_right_index(col(self.key), self.fences))
        running_window = (
            Window.partitionBy("range")
            .orderBy(self.key, *self.offsets)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_totals = {
            f"{name}_before": lit(offsets)[df["range"]]
            + F.sum(name).over(running_window)
            - df[name]
            for name, offsets in self.offsets.items()
        }
        return df.withColumns(running_totals).drop("range")
