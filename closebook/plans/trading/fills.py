"""Aggregations and checks on fills (trade executions), the largest table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from closebook.functions import ColumnOrName, as_column, times
from closebook.functions.amounts import (
    exact_sum,
    from_nano,
    is_sell,
    null_to_zero,
    signed_cost,
    total,
)
from closebook.operators.asof import asof_join
from closebook.operators.joins import Names, filter_by_names
from closebook.period import DEFAULT_CUT
from closebook.plans.market.rates import index_ticks
from closebook.plans.trading.instruments import with_definition
from closebook.sources.books import Books, read_table

LIVE, BACKFILL = "live", "backfill"
CRYPTO, FUTURES = "crypto", "futures"
QUANTITY = "last_fill_quantity"
PRICE = "last_fill_price"
POSITION_KEY = ("market", "account", "symbol")

MAX_RATE_AGE = timedelta(minutes=65)

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB per group.
SKETCH_LG_SIZE = 14

# The rank error of approximate quantiles is at most 1/2000 of a group's row count.
QUANTILE_ACCURACY = 2000


def crypto_fills(fills: DataFrame) -> DataFrame:
    """Filter to fills on crypto venues, whose quantities are stored in nano units."""
    return fills.where(col("market") == CRYPTO)


def in_market_units(quantity: ColumnOrName) -> Column:
    """Convert a stored quantity to coins if ``market`` is crypto, otherwise to contracts."""
    contracts = as_column(quantity).cast("double")
    return when(col("market") == CRYPTO, from_nano(quantity)).otherwise(contracts)


def version_order() -> list[ColumnOrName]:
    """Return sort keys for a trade's versions, latest last. Backfill takes precedence on ties."""
    priority_cols = ["insert_time", col("feed") == BACKFILL, QUANTITY, PRICE]
    return [
        *priority_cols,
        "side",
        "account",
        "symbol",
        "trade_date",
        "fill_time",
        "market",
    ]


def summarize_fills(fills: DataFrame, owner_col: str) -> DataFrame:
    """Aggregate crypto fills by ``owner_col`` (client or account), day and symbol.

    Sold quantities are negative. ``average_price`` is the net cost per net unit, 0 when flat.
    """
    keys = [owner_col, "trade_date", "symbol"]
    totals = (
        crypto_fills(fills)
        .where(col(owner_col).isNotNull())
        .groupBy(*keys)
        .agg(
            exact_sum(QUANTITY, ~is_sell()).alias("bought"),
            exact_sum(QUANTITY, is_sell()).alias("sold"),
            from_nano(total(signed_cost(QUANTITY, PRICE))).alias("notional"),
        )
    )
    net_quantity = from_nano(col("bought") - col("sold"))
    return totals.select(
        *keys,
        from_nano("bought").alias("long_quantity"),
        from_nano(-col("sold")).alias("short_quantity"),
        net_quantity.alias("quantity"),
        "notional",
        null_to_zero(try_divide("notional", net_quantity)).alias("average_price"),
    )


def client_trading(fills: DataFrame, clients: Names | None = None) -> DataFrame:
    """Compute net quantity, net cost and average price by client, day and symbol.

    Includes all clients unless ``clients`` is given.
    """
    summary = summarize_fills(filter_by_names(fills, "client", clients), "client")
    return summary.drop("long_quantity", "short_quantity")


def account_trading(fills: DataFrame, accounts: Names | None = None) -> DataFrame:
    """Return non-zero position changes by account, day and symbol, with quantities bought and sold.

    Includes all accounts unless ``accounts`` is given.
    """
    summary = summarize_fills(filter_by_names(fills, "account", accounts), "account")
    return summary.where(col("quantity") != 0)


def fill_times(fills: DataFrame, cutoff: time = DEFAULT_CUT) -> DataFrame:
    """Convert each fill's Chicago local time to downstream formats and add its cutoff date."""
    converted = fills.select(
        "tid",
        "fill_time",
        times.to_utc("fill_time").alias("utc_time"),
        times.cut_day("fill_time", cutoff).alias("cut_day"),
    )
    return converted.select(
        "tid",
        "fill_time",
        "utc_time",
        times.epoch_micros("utc_time").alias("epoch_micros"),
        times.iso_utc_text("utc_time").alias("iso_utc"),
        "cut_day",
        times.roll_to_friday("cut_day").alias("business_day"),
    )


def join_fills_to_index_rates(
    books: Books, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """As-of join each priced crypto fill to its coin's latest index rate at execution time."""
    priced_fills = crypto_fills(books.fills).where(col(PRICE).isNotNull())
    fills = with_definition(priced_fills, books.instruments, ["symbol_root"]).select(
        "tid",
        "feed",
        col("symbol_root").alias("coin"),
        PRICE,
        times.to_utc("fill_time").alias("utc_time"),
    )
    rates = index_ticks(books.price_ticks).toDF("coin", "rate_time", "rate")
    joined = asof_join(fills, rates, ["coin"], "utc_time", "rate_time", "rate", max_age)
    ratio = (col(PRICE) / col("rate")).alias("price_ratio")
    return joined.select("tid", "feed", "coin", PRICE, "rate", "rate_time", ratio)


def estimate_trade_counts(fills: DataFrame) -> DataFrame:
    """Estimate distinct trades and accounts per endpoint, daily and overall (``period`` 'all').

    HyperLogLog sketches are built once per day and merged for the overall counts.
    """
    daily_sketches = fills.groupBy("endpoint", "trade_date").agg(
        count("*").alias("rows"),
        hll_sketch_agg("tid", SKETCH_LG_SIZE).alias("trades"),
        hll_sketch_agg("account", SKETCH_LG_SIZE).alias("accounts"),
    )
    periods = array(col("trade_date").cast("string"), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("endpoint", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("trades")).alias("trade_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("account_count"),
        )
    )


def compute_booking_latency(
    fills: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute execution-to-insert latency in seconds, per feed and endpoint.

    Percentiles are approximated from one mergeable sketch per group, which avoids sorting.
    """
    delay = times.seconds_between("fill_time", "insert_time")
    probabilities = [p / 100 for p in percentiles]
    summary = (
        fills.select("feed", "endpoint", delay.alias("delay"))
        .groupBy("feed", "endpoint")
        .agg(
            count("*").alias("row_count"),
            F.max("delay").alias("max_delay"),
            percentile_approx("delay", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_cols = {
        f"p{p}_delay": get("quantiles", i) for i, p in enumerate(percentiles)
    }
    return summary.withColumns(percentile_cols).drop("quantiles")


def client_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's net quantity, net cost and average price per day and symbol."""
    return client_trading(read_table(spark, data_dir, "fills"))


def account_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position changes by account, day and symbol, with quantities bought and sold."""
    return account_trading(read_table(spark, data_dir, "fills"))


def fill_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's UTC timestamp, epoch microseconds, ISO string and cutoff date."""
    return fill_times(read_table(spark, data_dir, "fills"))


def fills_marked_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill price with the index rate as of its execution time."""
    return join_fills_to_index_rates(Books(spark, data_dir))


def approx_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades and accounts per venue, cheaply enough for a status dashboard."""
    return estimate_trade_counts(read_table(spark, data_dir, "fills"))


def approx_booking_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fill arrival delays, which determine how many past days a rerun must cover."""
    return compute_booking_latency(read_table(spark, data_dir, "fills"))
