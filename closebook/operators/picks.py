"""Per-key deduplication and row selection: latest or earliest (with or without ties) and top N."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from closebook.functions import ColumnOrName, quoted
from closebook.operators.joins import lookup

_MinMaxFunction = Callable[[ColumnOrName], Column]


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorting first.

    Uses an aggregation, so each task shuffles only one row per key. The remaining columns break
    ties, which keeps the result deterministic across task retries. Columns named in ``totals`` are
    aggregated over all of the key's rows instead of taking the selected row's value.
    """
    return _one_per_key(rows, keys, order, F.max, totals or {})


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``; see :func:`last_per_key`."""
    return _one_per_key(rows, keys, order, F.min, {})


def keep_latest(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each key's full snapshot at its latest ``time_col``, including ties and duplicates."""
    return _ties_per_key(rows, keys, time_col, F.max)


def keep_earliest(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows at each key's earliest ``time_col``, including ties and duplicates."""
    return _ties_per_key(rows, keys, time_col, F.min)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    place: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a one-based row number in column ``place``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most
    ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(place, row_number).where(col(place) <= limit)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_fn: _MinMaxFunction,
    totals: Mapping[str, Column],
) -> DataFrame:
    columns = rows.columns
    top_level_cols = {*keys, *totals}
    sort_key = [
        c if isinstance(c, str) else c.alias(f"_by{i}") for i, c in enumerate(order)
    ]
    used_cols = top_level_cols | {c for c in order if isinstance(c, str)}
    row_struct = agg_fn(
        struct(*sort_key, *(name for name in columns if name not in used_cols))
    )
    aggregates = [aggregate.alias(name) for name, aggregate in totals.items()]
    deduped = rows.groupBy(*keys).agg(row_struct.alias("_row"), *aggregates)
    if not keys:
        deduped = deduped.where(col("_row").isNotNull())
    return deduped.selectExpr(
        *(("" if c in top_level_cols else "_row.") + quoted(c) for c in columns)
    )


def _ties_per_key(
    rows: DataFrame, keys: Sequence[str], time_col: str, agg_fn: _MinMaxFunction
) -> DataFrame:
    timestamped = rows.where(col(time_col).isNotNull())
    selected_times = timestamped.groupBy(*keys).agg(agg_fn(time_col).alias(time_col))
    return lookup(
        timestamped, selected_times, [*keys, time_col], "left_semi", nulls_match=True
    )
