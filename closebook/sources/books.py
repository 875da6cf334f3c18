"""The firm's tables, read from a folder with one Parquet file or folder per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from closebook.files import Folder
from closebook.period import Period
from closebook.session import run_concurrently
from closebook.sources.schemas import SCHEMAS, TIME_COLUMNS

MAX_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    return _select_declared_columns(df, table)


def read_tables_with_inferred_schema(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the named tables with schemas inferred from their files instead of the declared ones."""
    read_tasks = [
        partial(spark.read.parquet, table_path(data_dir, name)) for name in names
    ]
    return dict(zip(names, run_concurrently(spark, *read_tasks)))


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that ingests every new file in size-limited micro-batches.

    By default Spark skips files over a week older than the newest, which could drop late arrivals.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = table_path(data_dir, table)
    if not Folder(spark, path).is_folder():
        # A file stream cannot read a single file path, so use a glob that matches only that file.
        path = table_path(data_dir, f"{{{table}}}")
    reader = create_file_stream_reader(spark, max_batch_bytes).schema(SCHEMAS[table])
    return _select_declared_columns(reader.parquet(path), table)


def select_rules(rules_df: DataFrame, kind: str, *fields: str) -> DataFrame:
    """Select ``name`` and ``fields`` from report rules of ``kind``, dropping rows with nulls."""
    return rules_df.where(rules_df.kind == kind).selectExpr("name", *fields).dropna()


class Books:
    """The firm's tables, exposed as lazily loaded attributes.

    A table passed as a keyword argument overrides the one in ``data_dir``, so it can come from a
    database, a catalog or a folder of CSV files instead.
    """

    fills: DataFrame
    trading_eod: DataFrame
    eod_balances: DataFrame
    balance_feeds: DataFrame
    position_snapshots: DataFrame
    bank_balances: DataFrame
    price_ticks: DataFrame
    inbox_files: DataFrame
    account_config: DataFrame
    instruments: DataFrame
    daily_marks: DataFrame
    report_rules: DataFrame

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        unknown_tables = sorted(set(tables) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.data_dir = data_dir
        self._given = set(tables)
        vars(self).update(tables)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS or self.data_dir is None:
            raise AttributeError(f"these books have no table {table!r}")
        setattr(self, table, read_table(self.spark, self.data_dir, table))
        return getattr(self, table)

    def is_stored(self, table: str) -> bool:
        """Return whether a table is read from ``data_dir``."""
        return self.data_dir is not None and table not in self._given

    def during(self, period: Period, table: str) -> DataFrame:
        """Return a table with a pushdown filter for ``period``, if it has a time column."""
        df = getattr(self, table)
        column = TIME_COLUMNS.get(table)
        if column is None:
            return df
        is_date = dict(df.dtypes)[column] == "date"
        return df.where(period.includes(column) if is_date else period.spans(column))


def _select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order; partitioning by day moves one last, or adds one."""
    return (
        df if df.columns == _column_names(table) else df.select(*_column_names(table))
    )


@cache
def _column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names
