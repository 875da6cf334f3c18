"""Hourly OHLC bars from the live tick feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from closebook.functions.times import day_of
from closebook.operators.days import Calendar
from closebook.operators.keyed import filter_by_key
from closebook.operators.series import HOUR, bucket_start
from closebook.plans.market.rates import index_ticks
from closebook.sinks.tables import AppendTable, Load, VersionedTable
from closebook.streaming.live_table import LiveTable


class HourlyBars(LiveTable):
    """One index-rate OHLC bar per coin and UTC hour, updated whenever a late tick arrives.

    Duplicate ticks can arrive arbitrarily late, so distinct ticks are stored, partitioned by day.
    Each batch is deduplicated against them, and only new ticks are stored and merged into the bars.
    """

    source = "price_ticks"
    key = ("day", "symbol", "hour_start")

    @cached_property
    def _ticks(self) -> AppendTable:
        schema = "symbol string, tick_time timestamp_ntz, price double, day date"
        return AppendTable(self.spark, f"{self.path}/ticks", schema, "day")

    @cached_property
    def _bars(self) -> VersionedTable:
        tick_type = "struct<tick_time: timestamp_ntz, price: double>"
        schema = f"""day date, symbol string, hour_start timestamp_ntz, first_tick {tick_type},
                     high_price double, low_price double, last_tick {tick_type}, tick_count bigint"""
        return VersionedTable(self.spark, f"{self.path}/bars", schema, "day")

    def prepare(self, df: DataFrame) -> DataFrame:
        return index_ticks(df).withColumn("day", day_of("tick_time"))

    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        if self._bars.has_applied(load):
            return
        days = Calendar.of(batch_df, "day")
        load_name = f"{load.name}-{load.number}"
        existing_df = self._ticks.read(days, without_load=load_name)
        duplicates_df = filter_by_key(
            existing_df, batch_df, ["tick_time", "symbol", "price"]
        )
        self._ticks.write_load(load_name, batch_df.subtract(duplicates_df))

        tick = struct("tick_time", "price")
        single_tick_bars_df = self._ticks.read_load(load_name, days).select(
            "day",
            "symbol",
            bucket_start("tick_time", HOUR).alias("hour_start"),
            *(tick.alias(name) for name in ("first_tick", "last_tick")),
            *(col("price").alias(name) for name in ("high_price", "low_price")),
            lit(1).alias("tick_count"),
        )
        self._bars.merge(single_tick_bars_df, self.key, self._combine, load)

    def read(self) -> DataFrame:
        return self._bars.read().selectExpr(
            "symbol",
            "hour_start",
            "first_tick.price AS open_price",
            "high_price",
            "low_price",
            "last_tick.price AS close_price",
            "tick_count",
        )

    def _combine(self, bars_df: DataFrame) -> DataFrame:
        return bars_df.groupBy(*self.key).agg(
            *(F.min(name).alias(name) for name in ("first_tick", "low_price")),
            *(F.max(name).alias(name) for name in ("last_tick", "high_price")),
            F.sum("tick_count").alias("tick_count"),
        )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return every coin's hourly bars."""
    return HourlyBars.replay(spark, data_dir)
