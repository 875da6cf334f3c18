"""Inserts, updates and deletes by key, implemented as joins between a table and a change batch.

As in SQL, a key containing a null never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from closebook.functions.amounts import null_to_zero
from closebook.operators.joins import anti_join, keep_listed, lookup
from closebook.operators.picks import first_per_key
from closebook.operators.reshape import union_by_name

INSERT, UPDATE, DELETE = "I", "U", "D"


def missing_rows(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not yet in ``table``, including duplicates."""
    return anti_join(batch, filter_to_key_range(batch, table, keys[0]), keys)


def filter_by_key(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch``."""
    return keep_listed(filter_to_key_range(batch, table, keys[0]), batch, keys)


def delete_by_key(
    table: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``table`` without the rows whose key is in ``deletes``."""
    return anti_join(table, deletes, keys)


def update_by_key(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Update ``value_cols`` from each key's latest change by ``order``, including null values.

    Adds an ``updated`` column indicating whether a change matched the row.
    """
    latest = changes.groupBy(*keys).agg(
        F.max(_change_struct(order, value_cols)).alias("_update")
    )
    is_matched = col("_update").isNotNull()
    updated = _set_values(lookup(table, latest, keys), value_cols, is_matched)
    return updated.select(
        *(c for c in table.columns if c != "updated"), is_matched.alias("updated")
    )


def count_by_key(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the changes (``change_count``) and existing rows (``stored_count``) per changed key."""
    change_counts = changes.groupBy(*keys).agg(count("*").alias("change_count"))
    stored_counts = table.groupBy(*keys).agg(count("*").alias("stored_count"))
    counts = change_counts.join(stored_counts, list(keys), "left")
    return counts.withColumn("stored_count", null_to_zero("stored_count"))


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
    op_col: str = "op",
) -> DataFrame:
    """Apply change data capture (CDC) records to ``table`` in ``order``, which must be unique.

    ``I`` inserts a row unless its key exists at that point, ``U`` updates ``value_cols`` on the
    key's rows, and ``D`` deletes them. Columns missing from ``changes`` are null in inserted rows.

    A key's changes are never replayed in a single task, because three of them determine the result.
    The last delete discards everything before it. If no existing row remains, the first subsequent
    insert adds one. The last update applies if its rows existed at that point.
    """
    sort_key, op = struct(*order), col(op_col)
    change_summary = changes.groupBy(*keys).agg(
        F.max(when(op == DELETE, sort_key)).alias("_deleted_at"),
        F.max(when(op == UPDATE, _change_struct(order, value_cols))).alias("_update"),
    )
    never_deleted = col("_deleted_at").isNull()

    retained = lookup(table, change_summary, keys).where(never_deleted)
    inserts = lookup(changes.where(op == INSERT), change_summary, keys, "inner")
    first_inserts = first_per_key(
        inserts.where(never_deleted | (sort_key > col("_deleted_at"))), keys, order
    )
    inserted = lookup(
        first_inserts, table.select(*keys).distinct(), keys, "left_anti", never_deleted
    )
    return union_by_name(
        _set_values(retained, value_cols, col("_update").isNotNull()),
        _set_values(inserted, value_cols, col("_update.place") > sort_key),
    ).select(*table.columns)


def filter_to_key_range(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to rows between the minimum and maximum ``key`` of ``batch``, inclusive.

    The bounds are collected first because predicate pushdown requires literals. With sequential
    ids, this lets a daily batch skip nearly all of a long history. The bounds are collected as
    strings to avoid time zone conversion.
    """
    bounds = batch.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    min_key, max_key = (lit(bound).cast(batch.schema[key].dataType) for bound in bounds)
    return table.where(col(key).between(min_key, max_key))


def _change_struct(order: Sequence[str], value_cols: Sequence[str]) -> Column:
    return struct(struct(*order).alias("place"), struct(*value_cols).alias("values"))


def _set_values(
    df: DataFrame, value_cols: Sequence[str], condition: Column
) -> DataFrame:
    new_values = col("_update.values")
    return df.withColumns(
        {c: when(condition, new_values[c]).otherwise(col(c)) for c in value_cols}
    )
