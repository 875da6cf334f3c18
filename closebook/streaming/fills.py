"""Streaming tables for running net positions and backfill corrections to fills."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from closebook.functions.amounts import signed_quantity, signed_cost, total
from closebook.plans.trading.fills import (
    BACKFILL,
    LIVE,
    POSITION_KEY,
    PRICE,
    QUANTITY,
    in_market_units,
)
from closebook.sinks.tables import Load, VersionedTable
from closebook.streaming.live_table import LiveTable


class NetPositions(LiveTable):
    """Cumulative net position and entry cost per market, account and symbol.

    Quantities are exact decimals in the market's native units, so rounding errors don't accumulate.
    """

    source = "fills"
    key = POSITION_KEY

    @cached_property
    def _positions(self) -> VersionedTable:
        schema = """market string, account string, symbol string, quantity decimal(38,0),
                    cost double, fill_count bigint, last_fill_time timestamp_ntz"""
        return VersionedTable(self.spark, f"{self.path}/positions", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.key,
            signed_quantity(QUANTITY).alias("quantity"),
            signed_cost(QUANTITY, PRICE).alias("cost"),
            lit(1).alias("fill_count"),
            col("fill_time").alias("last_fill_time"),
        )

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        self._positions.merge(batch_df, self.key, self._combine, load)

    def read(self) -> DataFrame:
        return self._positions.read().select(
            *self.key,
            in_market_units("quantity").alias("position"),
            in_market_units("cost").alias("entry_cost"),
            "fill_count",
            "last_fill_time",
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(total(name).alias(name) for name in ("quantity", "cost", "fill_count")),
            F.max("last_fill_time").alias("last_fill_time"),
        )


class BackfillMatches(LiveTable):
    """One row per trade with the latest record from each feed, however far apart they arrive.

    Each batch is aggregated to one row per trade and appended without reading existing data. Live
    and backfill records are merged on read, and compaction persists the merged result.
    """

    source = "fills"
    feeds = (LIVE, BACKFILL)

    @cached_property
    def _trades(self) -> VersionedTable:
        version_type = (
            "struct<insert_time: timestamp_ntz, price: double, quantity: bigint>"
        )
        schema = f"tid bigint, {LIVE} {version_type}, {BACKFILL} {version_type}"
        return VersionedTable(self.spark, f"{self.path}/trades", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        price = col(PRICE).alias("price")
        quantity = col(QUANTITY).alias("quantity")
        version = struct("insert_time", price, quantity)
        feed_columns = [
            when(col("feed") == feed, version).alias(feed) for feed in self.feeds
        ]
        return df.where(col("feed").isin(*self.feeds)).select("tid", *feed_columns)

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        self._trades.append(self._combine(batch_df), load)

    def compact(self) -> None:
        """Compact the batch directories into one. Run periodically, while the stream is stopped."""
        self._trades.replace(self._combine(self._trades.read()))

    def read(self) -> DataFrame:
        """Return trades in both feeds, flagged ``corrected`` if price or quantity differs."""
        live = col(LIVE)
        backfill = col(BACKFILL)
        fields = ("price", "quantity")
        same_price, same_quantity = (
            live[name].eqNullSafe(backfill[name]) for name in fields
        )
        return (
            self._combine(self._trades.read())
            .where(live.isNotNull() & backfill.isNotNull())
            .select(
                "tid",
                *(
                    col(feed)[name].alias(f"{feed}_{name}")
                    for name in fields
                    for feed in self.feeds
                ),
                (~(same_price & same_quantity)).alias("corrected"),
            )
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("tid").agg(*(F.max(feed).alias(feed) for feed in self.feeds))


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fills and return the running position of every account and symbol."""
    return NetPositions.replay(spark, data_dir)


def stream_backfill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fill feeds and return the matched trades, flagging corrections."""
    return BackfillMatches.replay(spark, data_dir)
