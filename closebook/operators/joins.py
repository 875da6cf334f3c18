"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from closebook.functions import quoted

BROADCAST_LIMIT_SETTING = "spark.closebook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024
MAX_NAMES_IN_FILTER = 1_000
MAX_BROADCAST_KEYS = 1_000_000

Names = DataFrame | Sequence[str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, dropping the table's key columns.

    ``where`` is an additional join condition. Spark broadcasts the table if its measured size is
    small. Otherwise, adaptive query execution (AQE) splits skewed partitions across tasks, but only
    if the join doesn't share its partitioning with an upstream or downstream aggregation. Null-safe
    equality guarantees this, because it hashes the join keys differently.
    """
    key_template = "{0} <=> {1}" if nulls_match else "{0} <=> {1} AND {1} IS NOT NULL"
    return _join(rows, table, keys, key_template, how, where)


def broadcast_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join as in :func:`lookup`, broadcasting ``table`` if its sources' total stored size is small.

    Spark estimates a join's size as the product of its inputs, so it overestimates a table derived
    from a few small ones and would shuffle ``rows`` first. Falls back to a regular lookup if the
    sources exceed the broadcast limit or a source's size is unknown.
    """
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if _source_bytes(table) > int(limit):
        return lookup(rows, table, keys, how, where)
    return _join(rows, broadcast(table), keys, "{0} = {1}", how, where)


def keep_listed(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``listed``, which may be any size and contain duplicate keys."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_semi")


def filter_by_names(rows: DataFrame, column: str, names: Names | None) -> DataFrame:
    """Filter to rows whose ``column`` is in ``names``; ``None`` disables the filter.

    ``names`` is a list or single-column DataFrame of any size. Short lists use a predicate that is
    pushed down to the scan; long lists use a semi-join.
    """
    if names is None:
        return rows
    if not isinstance(names, DataFrame):
        if len(names) <= MAX_NAMES_IN_FILTER:
            return rows.where(col(column).isin(list(names)))
        names = rows.sparkSession.createDataFrame(
            [(name,) for name in names], "name string"
        )
    return keep_listed(rows, names.toDF(column), [column])


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame of narrow keys if its row count is small."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def anti_join(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``listed``."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_anti")


def flag_listed(
    rows: DataFrame,
    listed: DataFrame,
    keys: Sequence[str],
    flag: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether each row's key is in ``listed``."""
    flagged_keys = listed.select(*keys).distinct().withColumn(flag, lit(True))
    joined = lookup(rows, flagged_keys, keys, nulls_match=nulls_match)
    return joined.withColumn(flag, col(flag).isNotNull())


def replace_aliases(rows: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace ``column`` values using ``aliases(name, target)``. Aliases are not transitive."""
    joined = broadcast_lookup(rows, aliases.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_template: str,
    how: str,
    where: Column | None,
) -> DataFrame:
    renames = {key: f"_table_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            key_template.format(*map(quoted, pair)) for pair in renames.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def _source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
