"""Load the live feed and its backfill into one fills table by append, insert-if-absent or upsert.

All three are idempotent and identify a batch by its content: replaying it under any name is a
no-op, and reusing a load name with different rows is rejected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from closebook.functions.amounts import exact_sum
from closebook.operators.keyed import missing_rows
from closebook.operators.picks import last_per_key
from closebook.plans.trading.fills import BACKFILL, LIVE, PRICE, QUANTITY, version_order
from closebook.session import new_run_dir
from closebook.sinks.tables import AppendTable, VersionedTable
from closebook.sources.books import read_table
from closebook.sources.schemas import SCHEMAS


def fills_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table of raw fills, partitioned by trade date."""
    return AppendTable(spark, path, SCHEMAS["fills"], "trade_date")


def trades_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table of deduplicated trades, each with the number of ``versions`` received."""
    return VersionedTable(
        spark, path, f"{SCHEMAS['fills']}, versions bigint", "trade_date"
    )


def insert_missing_fills(table: AppendTable, load_name: str, batch: DataFrame) -> None:
    """Insert rows from ``batch`` whose ``tid`` is in no other load; existing rows never change."""
    table.append(load_name, batch, choose=partial(missing_rows, keys=["tid"]))


def upsert_fills(table: VersionedTable, load_name: str, batch: DataFrame) -> None:
    """Upsert a batch of files once, rewriting only partitions that hold or receive its trades."""
    versioned_df = batch.withColumn("versions", lit(1))
    table.merge(
        versioned_df,
        ["tid"],
        latest_versions,
        table.load_of(load_name, versioned_df),
        copy=False,
    )


def latest_versions(fills: DataFrame) -> DataFrame:
    """Return the latest version of each trade, with the total number of versions received."""
    return last_per_key(
        fills, ["tid"], version_order(), totals={"versions": F.sum("versions")}
    )


def compute_control_totals(fills: DataFrame) -> DataFrame:
    """Compute counts and exact quantity per day, feed and market to reconcile with the source."""
    return fills.groupBy("trade_date", "feed", "market").agg(
        count("*").alias("row_count"),
        count_distinct("tid").alias("trade_count"),
        count("liquidity_flag").alias("flagged_count"),
        exact_sum(QUANTITY).cast("decimal(38,0)").alias("quantity_sum"),
    )


def fills_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both feeds to a new table and return its control totals."""
    fills = read_table(spark, data_dir, "fills")
    feed = col("feed")
    table = fills_table(spark, new_run_dir(spark, "fills-append"))
    table.append(LIVE, fills.where(feed == LIVE))
    table.append(BACKFILL, fills.where(feed == BACKFILL).drop("liquidity_flag"))
    return compute_control_totals(table.read())


def fills_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live fills, insert missing trades from the backfill and return the table."""
    fills = read_table(spark, data_dir, "fills")
    feed = col("feed")
    table = fills_table(spark, new_run_dir(spark, "fills-insert"))
    table.append(LIVE, fills.where(feed == LIVE))
    insert_missing_fills(table, BACKFILL, fills.where(feed == BACKFILL))
    return table.read().select(
        "tid", "feed", "account", "symbol", "trade_date", QUANTITY, PRICE
    )


def fills_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live trades, upsert the backfill and return each trade's latest version."""
    fills = read_table(spark, data_dir, "fills")
    is_backfill = col("feed") == BACKFILL
    table = trades_table(spark, new_run_dir(spark, "fills-upsert"))
    upsert_fills(table, LIVE, fills.where(~is_backfill))
    upsert_fills(table, BACKFILL, fills.where(is_backfill))
    output_columns = [
        "tid",
        "account",
        "symbol",
        "side",
        "trade_date",
        QUANTITY,
        PRICE,
        "insert_time",
    ]
    return table.read().select(
        *output_columns, is_backfill.alias("from_backfill"), "versions"
    )
