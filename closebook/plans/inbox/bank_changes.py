"""Parse and validate files of manual changes to the stored bank balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_distinct, col, lower, size, when
from pyspark.sql.types import DecimalType, IntegerType, LongType

from closebook.functions.text import split_fields, null_to_empty, get_value_by_name
from closebook.operators.conform import ColumnRule, TableRules, conform
from closebook.operators.keyed import DELETE, INSERT, UPDATE, count_by_key
from closebook.plans.inbox.lines import explode_data_lines, extract_header_line
from closebook.sources.books import Books

FOLDER = "changes/"
BANK_KEY = ("bank_account", "currency", "trade_date")
CHANGED_COLUMNS = ("balance", "source")
ARRIVAL_ORDER = ("arrived_at", "file_name", "line_no")

CHANGE_RULES = TableRules(
    (
        ColumnRule("op", required=True, choices=(INSERT, UPDATE, DELETE)),
        ColumnRule("id", LongType(), required=True),
        ColumnRule("bank_account", required=True, max_length=24),
        ColumnRule("currency", required=True, max_length=8),
        ColumnRule("trade_date", required=True, max_length=8),
        ColumnRule("balance", DecimalType(38, 9)),
        ColumnRule("revision", IntegerType(), bounds=(0, 255)),
        ColumnRule("source", max_length=16, default="manual"),
    )
)


def filter_change_files(inbox_df: DataFrame) -> DataFrame:
    """Return the inbox files in the changes folder."""
    return inbox_df.where(col("file_name").startswith(FOLDER))


def validate_changes(
    inbox_df: DataFrame, rules: TableRules = CHANGE_RULES
) -> DataFrame:
    """Validate each change line, returning its raw text and its typed values or ``error``.

    Headers are matched case-insensitively. A header with duplicate names is ambiguous, so every
    line of that file is rejected with the error ``header``.
    """
    header = col("header")

    def get_raw_field(name: str) -> Column:
        return when(
            array_contains(header, name),
            null_to_empty(get_value_by_name(header, "fields", name)),
        )

    files_df = filter_change_files(inbox_df).withColumn(
        "header", split_fields(lower(extract_header_line()))
    )
    has_duplicate_names = size(array_distinct(header)) < size(header)
    passthrough_cols = [*ARRIVAL_ORDER, "line"]
    lines_df = explode_data_lines(
        files_df.withColumn("error", when(has_duplicate_names, "header")), spread=True
    )
    records_df = lines_df.select(
        *passthrough_cols,
        "error",
        *(
            get_raw_field(name).alias(name)
            for name in sorted({r.source_field for r in rules.columns})
        ),
    )
    return conform(records_df, rules, keep=passthrough_cols, earlier_error="error")


def filter_valid_changes(validated_df: DataFrame) -> DataFrame:
    """Return the changes that passed validation."""
    return validated_df.where(col("error").isNull()).drop("error", "line")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and error."""
    invalid_df = validated_df.where(col("error").isNotNull())
    return invalid_df.select("file_name", "line_no", "error", "line")


def bank_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change files by counting the stored rows that each of their keys would affect."""
    books = Books(spark, data_dir)
    changes_df = filter_valid_changes(validate_changes(books.inbox_files))
    return count_by_key(books.bank_balances, changes_df, BANK_KEY)
