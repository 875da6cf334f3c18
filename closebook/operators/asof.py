"""As-of join: match each row to the latest quote at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from closebook.functions.times import MICROSECOND, to_epoch_micros, shift
from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name

ROWS_PER_TASK = 20_000
MAX_SKEWED_CELLS = 10_000


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    quote_time_col: str,
    value_col: str,
    tolerance: timedelta | None = None,
    bucket_width: timedelta = timedelta(minutes=5),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the time and value of the key's latest quote at or before each row's ``time_col``.

    Both are null if there is no quote within ``tolerance``. Ties on the quote timestamp are broken
    by the greatest value.

    Timestamps are bucketed, and a cell is one (key, bucket) pair. Rows and quotes are unioned and
    sorted within each cell, which is seeded with the last preceding quote, and quotes are then
    forward-filled. Rows are thus shuffled once, each matches at most one quote, and no task sorts a
    key's full history. Skewed cells are salted, with their quotes replicated for each salt value.
    """
    cell_keys = [*keys, "_bucket"]

    def to_bucket(timestamp_col: str) -> Column:
        return call_function(
            "div", to_epoch_micros(timestamp_col), lit(bucket_width // MICROSECOND)
        )

    left_df = df.withColumns({"_bucket": to_bucket(time_col), "_asks": lit(True)})
    deduped_quotes = (
        quotes.select(*keys, quote_time_col, value_col)
        .dropna()
        .groupBy(*keys, quote_time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_bucket", to_bucket(quote_time_col))
    )
    cell_sizes = left_df.groupBy(*cell_keys).agg(count("*").alias("_rows"))
    closing_quotes = deduped_quotes.groupBy(*cell_keys).agg(
        F.max(quote_time_col).alias(quote_time_col),
        max_by(value_col, quote_time_col).alias(value_col),
        count(value_col).alias("_quotes"),
    )
    right_df = union_by_name(
        deduped_quotes,
        _get_opening_quotes(
            cell_sizes, closing_quotes, keys, [quote_time_col, value_col]
        ),
    )

    skewed_cells = broadcast(
        _find_skewed_cells(cell_sizes, closing_quotes, cell_keys, rows_per_task)
    )
    n_salts = coalesce("_parts", lit(1))
    salt = F.hash(time_col).cast("bigint") + spark_partition_id()
    combined_df = union_by_name(
        lookup(left_df, skewed_cells, cell_keys, nulls_match=True).withColumn(
            "_part", pmod(salt, n_salts)
        ),
        lookup(right_df, skewed_cells, cell_keys, nulls_match=True).withColumn(
            "_part", explode(sequence(lit(0), n_salts - 1))
        ),
    )

    window = (
        Window.partitionBy("_bucket", *keys, "_part")
        .orderBy(coalesce(quote_time_col, time_col), col("_asks").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = combined_df.withColumns(
        {c: last(c, True).over(window) for c in (quote_time_col, value_col)}
    )
    within_tolerance = (
        lit(True)
        if tolerance is None
        else col(time_col) <= shift(quote_time_col, tolerance)
    )
    quote_cols = [
        when(within_tolerance, col(name)).alias(name)
        for name in (quote_time_col, value_col)
    ]
    return filled_df.where("_asks").select(*df.columns, *quote_cols)


def _find_skewed_cells(
    cell_sizes: DataFrame,
    closing_quotes: DataFrame,
    cell_keys: list[str],
    rows_per_task: int,
) -> DataFrame:
    """Return the cells that need salting and the number of salt values for each.

    A skewed cell exceeds both ``rows_per_task`` and 1/10,000 of all rows, so there are fewer than
    10,000 of them at any scale and they are safe to broadcast. The target row count per salt is at
    least the cell's quote count, so the extra copies of quotes never outnumber the rows.
    """
    skew_threshold = cell_sizes.agg(F.sum("_rows")).scalar() / MAX_SKEWED_CELLS
    return (
        cell_sizes.withColumn("_most", greatest(skew_threshold, lit(rows_per_task)))
        .where("_rows > _most")
        .transform(lookup, closing_quotes, cell_keys, nulls_match=True)
        .select(*cell_keys, expr("ceil(_rows / greatest(_most, _quotes)) AS _parts"))
    )


def _get_opening_quotes(
    cell_sizes: DataFrame,
    closing_quotes: DataFrame,
    keys: Sequence[str],
    quote_cols: list[str],
) -> DataFrame:
    """Return the last quote before each cell that has rows.

    Each key's window partition holds at most two rows per bucket.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket", col("_quotes").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(cell_sizes, closing_quotes)
        .withColumns({name: last(name, True).over(window) for name in quote_cols})
        .dropna(subset=["_rows", *quote_cols])
        .drop("_rows", "_quotes")
    )
