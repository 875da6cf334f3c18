"""Helpers to union, aggregate, pivot, rename and sort DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    transform,
)
from pyspark.sql.types import StructType

from closebook.functions import ColumnOrName, quoted
from closebook.functions.amounts import null_to_zero
from closebook.functions.text import get_value_by_name

_MAX_REPEAT_CHUNK_SIZE = 10_000


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Spark can optimise away, unlike one built from a list."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def roll_up(df: DataFrame, condition: Column, amount_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount_cols`` over the rows matching ``condition``, grouping by all other columns.

    The remaining rows pass through unchanged and are not shuffled.
    """
    keys = [name for name in df.columns if name not in amount_cols]
    summed_df = (
        df.where(condition)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
    )
    return df.where(~condition.eqNullSafe(True)).unionByName(summed_df)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks to avoid large arrays."""
    chunks = explode(sequence(col(count_col), lit(1), lit(-_MAX_REPEAT_CHUNK_SIZE)))
    copies = explode(
        array_repeat(lit(0), least("_left", lit(_MAX_REPEAT_CHUNK_SIZE)).cast("int"))
    )
    repeated_df = (
        df.where(col(count_col) > 0)
        .withColumn("_left", chunks)
        .withColumn("_copy", copies)
    )
    return repeated_df.drop(count_col, "_left", "_copy")


def collect_names_per_day(
    df: DataFrame, day_col: str, names_col: str
) -> dict[date, tuple[str, ...]]:
    """Collect an array column's sorted distinct elements per day, for use as column names."""
    grouped = df.select(day_col, explode(names_col).alias("name")).groupBy(day_col)
    per_day = grouped.agg(sort_array(collect_set("name"))).collect()
    return {day: tuple(names) for day, names in sorted(per_day)}


def pivot_arrays(
    df: DataFrame,
    names_col: str,
    values_col: str,
    pivot_names: Sequence[str],
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Pivot two parallel arrays into one column per name in ``pivot_names``, defaulting to 0.

    A name that collides case-insensitively with another column or a ``reserved`` name gets trailing
    underscores.
    """
    other_cols = [name for name in df.columns if name not in (names_col, values_col)]
    select_exprs = list(map(quoted, other_cols))
    used_names = {name.lower() for name in [*other_cols, *reserved]}
    for i, alias in enumerate(pivot_names):
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        select_exprs.append(f"_cells[{i}] AS {quoted(alias)}")
    names_array = lit(list(pivot_names)).cast("array<string>")
    cells = transform(
        names_array,
        lambda name: null_to_zero(get_value_by_name(names_col, values_col, name)),
    )
    return df.withColumn("_cells", cells).selectExpr(*select_exprs)


def lower_case_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames`` and lower-case all column names, raising ``ValueError`` on duplicates."""
    names = [(renames or {}).get(name, name).lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"columns differ only by case: {', '.join(duplicates)}")
    return df.toDF(*names)


def sort_with_balanced_ties(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows globally while avoiding partition skew from tied sort keys.

    The source partition ID breaks ties, which lets a range boundary fall between rows with equal
    sort keys.
    """
    return df.orderBy(*order_by, spark_partition_id())
