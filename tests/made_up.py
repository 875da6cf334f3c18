"""Helpers for building the firm's source tables from a few rows. All test data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.sources.books import Books, table_path
from closebook.sources.schemas import SCHEMAS

# Source constraints. Any other column may be null, and any other table may have duplicate rows.
NON_NULLABLE_COLUMNS = {
    "fills": "account endpoint feed fill_time insert_time market symbol tid trade_date",
    "trading_eod": "account client endpoint entry_type product symbol trade_date",
    "eod_balances": "account currency date_utc",
    "balance_feeds": "account endpoint shape",
    "position_snapshots": "account exchange snapshot_time",
    "bank_balances": "bank_account currency id insert_time trade_date",
    "price_ticks": "feed symbol tick_time",
    "inbox_files": "arrived_at content file_name",
    "account_config": "account",
    "instruments": "endpoint exchange id",
    "daily_marks": "mark_date mark_id source symbol",
    "report_rules": "kind name",
}
UNIQUE_KEY_TABLES = "bank_balances inbox_files account_config instruments daily_marks report_rules".split()


def march(day: int) -> date:
    """Return a date in March 2024. The 1st is a Friday, and DST starts on Sunday the 10th."""
    return date(2024, 3, day)


def at(day: int, time_of_day: str) -> datetime:
    """Return a wall-clock datetime on the given day of March 2024."""
    return datetime.fromisoformat(f"{march(day)} {time_of_day}")


def make_records(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, merged over ``defaults``."""
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def create_df(spark: SparkSession, schema: str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    empty_df = (
        spark.range(0).select(from_json(lit("{}"), schema).alias("row")).select("row.*")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(empty_df.columns, row))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        empty_df.columns
    )
    assert not unknown_columns, unknown_columns
    json_col = lit(json.dumps(records, default=_as_text))
    parsed = from_json(
        json_col, f"array<{empty_df.schema.simpleString()}>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def table(spark: SparkSession, name: str, *rows: dict, **defaults: object) -> DataFrame:
    """Create the named source table, using ``defaults`` for columns that a row doesn't set."""
    return create_df(spark, SCHEMAS[name], *({**defaults, **row} for row in rows))


def books(spark: SparkSession, **tables: DataFrame) -> Books:
    """Create ``Books`` with the given tables; all other tables are empty."""
    empty_tables = {name: table(spark, name) for name in SCHEMAS if name not in tables}
    return Books(spark, **empty_tables, **tables)


def inbox(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Create ``inbox_files`` from file names and contents, arriving a minute apart in order."""
    rows = [
        (name, at(1, f"10:{n:02}"), text)
        for n, (name, text) in enumerate(files.items())
    ]
    return create_df(spark, SCHEMAS["inbox_files"], *rows)


def create_data_dir(path: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet and return the directory; all other tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.pop(name, [])
        assert all(set(row) <= set(schema.names) for row in rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(path, name))
    assert not tables
    return str(path)


def write_edge_case_copy(source_dir: str, target_dir: Path) -> None:
    """Copy a data directory, shuffling rows and injecting duplicates and nulls where allowed."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        rows = pq.read_table(table_path(source_dir, name))
        duplicate_indices = rng.integers(
            len(rows), size=0 if name in UNIQUE_KEY_TABLES else len(rows) // 12
        )
        rows = rows.take(
            rng.permutation(np.concatenate([np.arange(len(rows)), duplicate_indices]))
        )
        for index, column in enumerate(rows.column_names):
            if column not in NON_NULLABLE_COLUMNS[name].split():
                with_nulls = pc.if_else(
                    rng.random(len(rows)) < 0.03, None, rows[column]
                )
                rows = rows.set_column(index, column, with_nulls)
        pq.write_table(rows, table_path(target_dir, name))


def _as_text(value: object) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)
