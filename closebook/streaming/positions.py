"""Current derivative positions from the risk system's snapshots."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from closebook.functions import row_hash
from closebook.functions.amounts import is_material
from closebook.operators.picks import keep_latest
from closebook.operators.reshape import union_by_name
from closebook.plans.positions.snapshots import (
    MIN_POSITION_SIZE,
    net_long_short,
    explode_position_entries,
)
from closebook.session import materialise
from closebook.sinks.tables import Load, VersionedTable
from closebook.streaming.live_table import LiveTable


class CurrentPositions(LiveTable):
    """Each account's net positions from its latest snapshot, which supersedes all earlier ones.

    A snapshot is parsed once on arrival and stored as exploded entries plus a marker row with a
    null symbol. The marker lets an empty snapshot stop a late, older one from reopening positions.
    """

    source = "position_snapshots"
    snapshot = ("snapshot_time", "content_hash")

    @cached_property
    def _entries(self) -> VersionedTable:
        schema = """account string, snapshot_time timestamp_ntz, content_hash bigint, side string,
                    symbol string, quantity double"""
        return VersionedTable(self.spark, f"{self.path}/positions", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        content_hash = row_hash(df.columns)
        return df.withColumns(
            {"content_hash": content_hash, "account": upper("account")}
        )

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        latest_df = materialise(keep_latest(batch_df, ["account"], "snapshot_time"))
        entries_df = explode_position_entries(latest_df, *self.snapshot)
        updates_df = union_by_name(
            entries_df.select("account", *self.snapshot, "side", "symbol", "quantity"),
            latest_df.select("account", *self.snapshot),
        )
        self._entries.merge(updates_df, ["account"], self._combine, load)

    def read(self) -> DataFrame:
        return (
            self._entries.read()
            .groupBy("account", col("symbol").alias("instrument"), "snapshot_time")
            .agg(net_long_short("quantity").alias("position"))
            .where(is_material("position", MIN_POSITION_SIZE))
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, ["account"], "snapshot_time").distinct()


def stream_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return every account's current net derivative positions."""
    return CurrentPositions.replay(spark, data_dir)
