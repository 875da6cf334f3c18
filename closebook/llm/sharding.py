"""Shard documents along a Hilbert curve to enable file skipping on multiple columns.

A lexicographic sort clusters only the leading column. Instead, each column is split into quantile
bins, the Hilbert curve traverses the resulting grid through adjacent cells, and each shard is a
contiguous segment of the curve. A shard therefore covers a narrow range of every column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lpad,
    octet_length,
    struct,
    xxhash64,
)

from closebook.llm.ordering import RangePartitions, bisect_right_index
from closebook.session import materialise, run_concurrently

ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("lang", "source", "size")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    law: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size``, the Hilbert ``curve`` index, ``shard`` and a consecutive per-shard ``slot``.

    ``size`` is the text's UTF-8 byte length (0 if null) plus 16, and may be used in ``dimensions``.
    Each dimension is split into up to ``2 ** bits`` quantile bins using exact counts, nulls first.
    ``law`` selects the balancing strategy: with ``rows``, shard row counts differ by at most one;
    with ``bytes``, each shard's size is within one document of the mean.

    Ties on the curve are broken by hashes of the text and id, so identical texts with identical
    metadata are adjacent and the result is independent of partitioning. Duplicate rows each get
    their own slot. Some shards are empty if there are fewer rows than shards, and empty input
    yields empty output. Texts are never split. If ``keep_text`` is false, the text column is
    dropped and never shuffled.
    """
    if (
        num_shards < 1
        or law not in ("rows", "bytes")
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "need a shard or more, the law rows or bytes, and 1 to 63 bits in all"
        )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    full_df = docs.withColumn("size", size).select(
        *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
        concat(
            _to_padded_hex(xxhash64("text")), _to_padded_hex(xxhash64("doc_id"))
        ).alias("tie"),
        lit(1).alias("rows"),
        col("size").alias("bytes"),
        (struct("*") if keep_text else struct("*").dropFields("text")).alias("doc"),
    )
    keys_df = materialise(full_df.drop("doc"))
    cells = run_concurrently(
        docs.sparkSession,
        *(partial(_quantile_cell, keys_df, axis, bits) for axis in axes),
    )

    @arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.array(columns, np.int64), bits))

    def with_sort_key(df: DataFrame) -> DataFrame:
        df = df.withColumn("curve", curve_index(*cells))
        return df.withColumn("key", concat(_to_padded_hex(col("curve")), "tie")).drop(
            "tie", *axes
        )

    keys_df = materialise(with_sort_key(keys_df))
    ranges = RangePartitions.measure(keys_df, "key", ["rows", "bytes"])
    shard = _bucket_index(f"{law}_before", ranges.total(law), num_shards)
    offsets = (
        ranges.with_totals_before(keys_df).groupBy(shard).agg(F.min("rows_before"))
    )
    offsets = dict(offsets.collect())
    slot = (
        col("rows_before") - lit([offsets.get(i, 0) for i in range(num_shards)])[shard]
    )

    doc = col("doc").withField("curve", col("curve"))
    doc = doc.withField("shard", shard).withField("slot", slot)
    return (
        ranges.with_totals_before(with_sort_key(full_df))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def build_shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``rows``, ``bytes`` and per-dimension ``min_``/``max_`` statistics."""
    bounds = [F.min(name).alias(f"min_{name}") for name in dimensions]
    bounds += [F.max(name).alias(f"max_{name}") for name in dimensions]
    totals = [count("*").alias("rows"), F.sum("size").alias("bytes")]
    return sharded_df.groupBy("shard").agg(*totals, *bounds)


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> None:
    """Write two new Parquet tables under ``path``: ``shards`` and ``manifest``.

    Each shard is a partition directory whose files are ordered by slot. Rows are written without
    repartitioning, so a shard does not have to fit in one task. Empty input produces no shards and
    an empty manifest.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/shards")
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{path}/shards"
    )
    build_shard_manifest(written_df, dimensions).write.parquet(f"{path}/manifest")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given one row of coordinates per axis (Skilling, 2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantile_cell(rows: DataFrame, axis: str, bits: int) -> Column:
    """Return each value's quantile bin on ``axis``, based on its midrank among all rows."""
    value_counts = materialise(rows.groupBy(axis).agg(count("*").alias("rows")))
    ranges = RangePartitions.measure(value_counts, axis, ["rows"])
    cell = _bucket_index("rows_before + `rows` div 2", ranges.total("rows"), 1 << bits)
    lower_bounds = (
        ranges.with_totals_before(value_counts).dropna().groupBy(cell).agg(F.min(axis))
    )
    lower_bounds = sorted(lower_bounds.collect())
    cells = lit([0, *(row[0] for row in lower_bounds)])
    return cells[bisect_right_index(col(axis), [row[1] for row in lower_bounds])]


def _bucket_index(position: str, total: int, num_buckets: int) -> Column:
    """Map a position in ``[0, total)`` to an equal-width bucket, using exact arithmetic."""
    return expr(
        f"int(CAST({position} AS decimal(20)) * {num_buckets} div {max(total, 1)})"
    )


def _to_padded_hex(number: Column) -> Column:
    return lpad(F.hex(number), 16, "0")
