"""Parse daily statements from futures brokers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, trim, when

from closebook.functions import evaluate_once
from closebook.functions.text import split_fields, plain_decimal, get_value_by_name
from closebook.functions.times import is_weekday, parse_compact_day
from closebook.plans.inbox.lines import extract_header_line
from closebook.sources.books import read_table
from closebook.sources.inbox import read_inbox

FOLDER = "broker/"
OK = "ok"

_FILE_NAME_PATTERN = rf"(?s)\A{FOLDER}(.+)_(\d{{8}})\.CSV\z"

# Matches the first line after the header whose first field is M: the total over all currencies.
_TOTAL_LINE_PATTERN = r"\n(M(?:,[^\r\n]*+)?)(?:[\r\n]|\z)"
_TOTAL_FIELD = "TOTAL EQUITY"


def broker_statements(inbox_df: DataFrame) -> DataFrame:
    """Return one row per statement file, with its ``total_equity`` or the reason it is missing.

    Files are named ``broker/<account>_<yyyyMMdd>.CSV``. ``status`` is ``ok``, ``bad_name``,
    ``no_total`` (no total line) or ``bad_value`` (the total equity is missing or not numeric).
    """
    file_date = parse_compact_day(regexp_extract("file_name", _FILE_NAME_PATTERN, 2))
    fields = split_fields("total_line")
    equity = plain_decimal(
        trim(
            get_value_by_name(split_fields(extract_header_line()), fields, _TOTAL_FIELD)
        )
    )
    has_valid_name = col("statement_date").isNotNull()
    status = (
        when(~has_valid_name, "bad_name")
        .when(col("total_line") == "", "no_total")
        .when(col("total_equity").isNull(), "bad_value")
        .otherwise(OK)
    )
    return (
        inbox_df.where(col("file_name").startswith(FOLDER))
        .withColumn("total_line", regexp_extract("content", _TOTAL_LINE_PATTERN, 1))
        .withColumn("statement_date", evaluate_once(file_date))
        .withColumn(
            "total_equity", evaluate_once(when(has_valid_name, equity.cast("double")))
        )
        .select(
            "file_name",
            when(
                has_valid_name, regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
            ).alias("account"),
            "statement_date",
            status.alias("status"),
            "total_equity",
        )
    )


def read_statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`broker_statements` on a folder of files named ``<account>_<yyyyMMdd>.CSV``."""
    return broker_statements(read_inbox(spark, folder, prefix=FOLDER))


def is_usable() -> Column:
    """Return whether a statement has a weekday equity total. Brokers don't settle on weekends."""
    return col("total_equity").isNotNull() & is_weekday("statement_date")


def broker_statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every broker statement's total equity, or the reason the file is unusable."""
    return broker_statements(read_table(spark, data_dir, "inbox_files"))
