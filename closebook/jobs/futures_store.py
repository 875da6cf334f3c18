"""Incrementally maintained daily futures aggregates, so a close need not re-aggregate all fills."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.operators.days import Calendar
from closebook.period import Period
from closebook.plans.positions.futures import aggregate_daily_trades, futures_fills
from closebook.sinks.tables import VersionedTable


def refresh_futures_trading(fills: DataFrame, path: str, cut: time) -> DataFrame:
    """Refresh the stored aggregates and return all rows, matching ``aggregate_daily_trades``.

    Fills are append-only, so a trade date has changed if and only if its fill count has. Counting
    scans only the market and date columns. Only changed dates are read in full and re-aggregated,
    which also handles late-arriving fills. Aggregates are stored separately for each cut time.
    """
    daily_trades = aggregate_daily_trades(fills, cut, per_trade_date=True)
    path = f"{path}/cut={cut:%H%M%S}"
    table = VersionedTable(fills.sparkSession, path, daily_trades.schema, "trade_date")

    source = futures_fills(fills).select("trade_date", lit(1).alias("unsummed"))
    stored = table.read().select("trade_date", -col("fill_count"))
    count_diffs = (
        source.union(stored)
        .groupBy("trade_date")
        .agg(F.sum("unsummed").alias("unsummed"))
    )
    changed = Calendar.of(count_diffs.where("unsummed != 0"), "trade_date")
    if changed.days:
        table.replace_days(
            changed, daily_trades.where(Period(changed.days).includes("trade_date"))
        )
    return table.read()
