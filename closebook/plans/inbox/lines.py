"""Split inbox CSV files into lines and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, posexplode, rtrim, substring_index

from closebook.functions import ColumnOrName
from closebook.functions.text import split_fields, split_lines


def extract_header_line(content: ColumnOrName = "content") -> Column:
    """Return the first line of a file."""
    return rtrim(substring_index(content, "\n", 1), lit("\r"))


def explode_data_lines(files_df: DataFrame, spread: bool = False) -> DataFrame:
    """Return one row per non-empty data line, with ``line_no`` (1-based), ``line`` and ``fields``.

    All columns of ``files_df`` except ``content`` are passed through. ``spread`` repartitions the
    lines across all tasks, which avoids skew when a single file may be very large.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    lines_df = (
        files_df.select(
            *passthrough_cols, posexplode(split_lines("content")).alias("place", "line")
        )
        .where("place > 0 AND line <> ''")
        .selectExpr(*passthrough_cols, "place + 1 AS line_no", "line")
    )
    if spread:
        lines_df = lines_df.repartition(*passthrough_cols, "line_no")
    return lines_df.withColumn("fields", split_fields("line"))
