"""Streaming tables for current venue balances and broker equity."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from closebook.functions.text import null_to_empty
from closebook.operators.picks import last_per_key
from closebook.plans.inbox.statements import OK, broker_statements, is_usable
from closebook.sinks.tables import Load, VersionedTable
from closebook.sources.schemas import SCHEMAS
from closebook.streaming.live_table import LiveTable


class LatestBalances(LiveTable):
    """The latest feed record per balance key. A late record never overwrites a newer one."""

    source = "balance_feeds"
    key = ("account", "endpoint", "shape", "currency", "sub_key")
    newest = ("as_of", "amount", "locked", "unrealized")

    @cached_property
    def _balances(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/balances", SCHEMAS[self.source])

    def prepare(self, df: DataFrame) -> DataFrame:
        normalized_keys = {
            "currency": upper(null_to_empty("currency")),
            "sub_key": null_to_empty("sub_key"),
        }
        return df.where(col("as_of").isNotNull()).withColumns(normalized_keys)

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        self._balances.merge(batch_df, self.key, self._combine, load)

    def read(self) -> DataFrame:
        return self._balances.read().select(*self.key, *self.newest)

    def _combine(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, self.newest)


class BrokerCash(LiveTable):
    """The latest usable statement per broker account, with total and invalid file counts."""

    source = "inbox_files"

    @cached_property
    def _accounts(self) -> VersionedTable:
        schema = """account string, statement_date date, total_equity double, file_count bigint,
                    broken_count bigint"""
        return VersionedTable(self.spark, f"{self.path}/accounts", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            broker_statements(df)
            .where(col("statement_date").isNotNull())
            .select(
                "account",
                when(is_usable(), col("statement_date")).alias("statement_date"),
                when(is_usable(), col("total_equity")).alias("total_equity"),
                lit(1).alias("file_count"),
                (col("status") != OK).cast("int").alias("broken_count"),
            )
        )

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        self._accounts.merge(batch_df, ["account"], self._combine, load)

    def read(self) -> DataFrame:
        return self._accounts.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        counts = {name: F.sum(name) for name in ("file_count", "broken_count")}
        return last_per_key(df, ["account"], ["statement_date"], totals=counts)


def stream_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all balance feeds and return every venue account's current balances."""
    return LatestBalances.replay(spark, data_dir)


def stream_broker_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox and return every broker account's latest total equity."""
    return BrokerCash.replay(spark, data_dir)
