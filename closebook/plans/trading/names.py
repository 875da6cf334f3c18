"""Daily active clients and accounts.

The trading system never purges positions, so retired clients and accounts remain in its
end-of-day entries. A name is active only on days when it appears in fills or the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct

from closebook.plans.trading.eod import net_balances
from closebook.plans.trading.fills import BACKFILL, LIVE, crypto_fills
from closebook.sources.books import Books


def active_names(fills: DataFrame, eod_balances: DataFrame) -> DataFrame:
    """Return one row per day, ``kind`` (client or account) and name, with a flag per source."""
    fill_names = crypto_fills(fills).select(
        "trade_date", _explode_client_and_account(), "feed", lit(False)
    )
    ledger_names = eod_balances.select(
        "date_utc", lit("account"), "account", lit(""), lit(True)
    )
    return (
        fill_names.union(ledger_names)
        .toDF("report_day", "kind", "name", "feed", "booked")
        .where(col("name").isNotNull())
        .groupBy("report_day", "kind", "name")
        .agg(
            bool_or(col("feed") == LIVE).alias("in_live"),
            bool_or(col("feed") == BACKFILL).alias("in_backfill"),
            bool_or("booked").alias("in_ledger"),
        )
    )


def idle_names(trading_eod: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the clients and accounts with positions but no fills on each day."""
    join_keys = ["trade_date", "kind", "name"]
    position_counts = (
        net_balances(trading_eod)
        .select("trade_date", _explode_client_and_account())
        .groupBy(*join_keys)
        .agg(count("*").alias("position_count"))
    )
    fill_names = (
        crypto_fills(fills)
        .select("trade_date", _explode_client_and_account())
        .distinct()
    )
    return position_counts.join(fill_names, join_keys, "left_anti")


def _explode_client_and_account() -> Column:
    """Return a generator expression that unpivots client and account to ``kind`` and ``name``."""
    name_structs = [
        struct(lit(kind).alias("kind"), col(kind).alias("name"))
        for kind in ("client", "account")
    ]
    return inline(array(*name_structs))


def daily_active_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active clients and accounts for each day."""
    books = Books(spark, data_dir)
    return active_names(books.fills, books.eod_balances)


def invalid_trading_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's clients and accounts that hold positions but did not trade."""
    books = Books(spark, data_dir)
    return idle_names(books.trading_eod, books.fills)
