"""Parse yield-curve files of deposit and bond yields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct

from closebook.functions import evaluate_once
from closebook.functions.text import (
    blank_to_null,
    split_fields,
    plain_decimal,
    get_value_by_name,
)
from closebook.functions.times import parse_iso_day
from closebook.operators.picks import first_per_key
from closebook.plans.inbox.lines import explode_data_lines, extract_header_line
from closebook.sources.books import read_table
from closebook.sources.inbox import read_inbox

FOLDER = "curves/"
DEPOSIT, BOND = "Deposit", "Bond"

# Maps each output column to its CSV header name (in any position) and its parser.
POINT_SCHEMA: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "maturity_date": ("Maturity Date", parse_iso_day),
    "point_type": ("Type", blank_to_null),
    "rate": ("Adjusted YTM", lambda text: plain_decimal(text).cast("double")),
}

_FILE_NAME_PATTERN = rf"(?s)\A{FOLDER}(.+)_(\d{{4}}-\d\d-\d\d)\.csv\z"


def parse_curve_points(inbox_df: DataFrame) -> DataFrame:
    """Return one typed row per curve, anchor date and maturity, keeping the first valid line.

    Files are named ``curves/<curve>_<yyyy-MM-dd>.csv``. Other files are ignored, as are lines with
    an unsupported type, no numeric rate, or no maturity after the anchor date.
    """
    file_date = parse_iso_day(regexp_extract("file_name", _FILE_NAME_PATTERN, 2))
    files_df = inbox_df.where(col("file_name").startswith(FOLDER)).select(
        regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("curve"),
        evaluate_once(file_date).alias("anchor_date"),
        split_fields(extract_header_line()).alias("header"),
        "content",
    )
    fields = [
        parse(get_value_by_name("header", "fields", header_name)).alias(column)
        for column, (header_name, parse) in POINT_SCHEMA.items()
    ]
    lines_df = explode_data_lines(files_df).withColumn(
        "point", evaluate_once(struct(*fields))
    )
    points_df = lines_df.select("curve", "anchor_date", "point.*", "line_no")
    valid_df = points_df.where(
        col("point_type").isin(DEPOSIT, BOND)
        & (col("maturity_date") > col("anchor_date"))
        & col("rate").isNotNull()
    )
    keys = ["curve", "anchor_date", "maturity_date"]
    return first_per_key(valid_df, keys, ["line_no"]).drop("line_no")


def read_curve_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`parse_curve_points` on a folder of files named ``<curve>_<yyyy-MM-dd>.csv``."""
    return parse_curve_points(read_inbox(spark, folder, prefix=FOLDER))


def curve_points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points of every yield-curve file."""
    return parse_curve_points(read_table(spark, data_dir, "inbox_files"))
