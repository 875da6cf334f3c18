"""Column profiling and freshness checks for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    get,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StringType, StructField

from closebook.files import Folder
from closebook.functions import quoted
from closebook.functions.times import day_of
from closebook.operators.reshape import union_by_name
from closebook.session import run_concurrently
from closebook.sources.books import Books, read_tables_with_inferred_schema, table_path
from closebook.sources.schemas import SCHEMAS, TIME_COLUMNS

# Tables that must be loaded before a close, mapped to the column used to measure freshness.
FRESHNESS_COLUMNS = {
    table: column for table, column in TIME_COLUMNS.items() if table != "daily_marks"
}

# The tables that loads write to, and that therefore need validation rules.
LOADED_TABLES = (
    "fills",
    "trading_eod",
    "eod_balances",
    "bank_balances",
    "position_snapshots",
)


def freshness(
    books: Books, time_columns: Mapping[str, str] = FRESHNESS_COLUMNS
) -> DataFrame:
    """Return each table's latest date as stored, and its lag in days behind the freshest table."""

    def get_last_date(table: str, column: str) -> DataFrame:
        last_date = day_of(F.max(column)).alias("last_date")
        return _prune_to_latest_rows(books, table, column).agg(
            lit(table).alias("table_name"), last_date
        )

    tasks = [partial(get_last_date, *item) for item in time_columns.items()]
    last_dates_df = union_by_name(*run_concurrently(books.spark, *tasks))
    summary_df = last_dates_df.agg(
        collect_list(struct("*")).alias("stores"), F.max("last_date").alias("newest")
    )
    return summary_df.select(inline("stores"), "newest").select(
        "table_name", "last_date", datediff("newest", "last_date").alias("days_behind")
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's ordinal, type, null count and max string length; one scan per table."""
    return union_by_name(*(_describe_table(name, df) for name, df in tables.items()))


def read_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read all tables of a Spark catalog database, keyed by name for :func:`describe_tables`."""
    names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    return {name: spark.table(f"{database}.`{name}`") for name in names}


def _prune_to_latest_rows(books: Books, table: str, column: str) -> DataFrame:
    """Filter a table to the rows that could contain the maximum of its time column.

    The last partition or file with a non-null time provides a lower bound. Using it as a literal
    enables partition pruning on tables partitioned by day; the result is correct for any layout.
    """
    df = getattr(books, table)
    if not books.is_stored(table):
        return df
    folder = Folder(books.spark, table_path(books.data_dir, table))
    reader = books.spark.read.schema(SCHEMAS[table]).option("basePath", folder.path)
    for name in reversed(folder.names_in(".")):
        partition_df = reader.parquet(f"{folder.path}/{name}")
        lower_bound = partition_df.agg(F.max(column).cast("string")).first()[0]
        if lower_bound is not None:
            return df.where(
                col(column) >= lit(lower_bound).cast(df.schema[column].dataType)
            )
    return df


def _describe_table(table: str, df: DataFrame) -> DataFrame:
    def build_stats_expr(field: StructField) -> str:
        column = quoted(field.name)
        length = (
            f"length({column})"
            if isinstance(field.dataType, StringType)
            else "int(NULL)"
        )
        return f"struct(count_if({column} IS NULL) AS null_count, max({length}) AS max_length)"

    types = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
    stats_df = df.selectExpr(
        f"array({', '.join(map(build_stats_expr, df.schema))}) AS columns"
    )
    return stats_df.select(posexplode("columns").alias("place", "column")).select(
        lit(table).alias("table_name"),
        get(lit(df.columns), "place").alias("column_name"),
        (col("place") + 1).alias("ordinal"),
        get(lit(types), "place").alias("data_type"),
        "column.*",
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each source table, for review before the daily reports run."""
    return freshness(Books(spark, data_dir))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the loaded tables, using inferred rather than declared schemas."""
    return describe_tables(
        read_tables_with_inferred_schema(spark, data_dir, LOADED_TABLES)
    )
