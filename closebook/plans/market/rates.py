"""USD index rates for coins: OHLC bars, aligned series, volatility, hedge ratios and coverage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lag,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    upper,
    when,
)

from closebook.functions.text import null_to_empty
from closebook.functions.times import day_of
from closebook.operators.joins import lookup
from closebook.operators.picks import top_per_key
from closebook.operators.reshape import union_by_name
from closebook.operators.series import DAY, HOUR, QUARTER_HOUR, align_series, resample
from closebook.plans.valuation.ledger import get_nonzero_balances
from closebook.sources.books import Books, read_table

OHLC = ("open_price", "high_price", "low_price", "close_price")


def index_ticks(price_ticks: DataFrame) -> DataFrame:
    """Return ``symbol``, ``tick_time`` and ``price`` for index ticks with a positive price."""
    is_valid = (col("feed") == "index") & (col("price") > 0)
    return price_ticks.where(is_valid).select("symbol", "tick_time", "price")


def daily_bars(price_ticks: DataFrame) -> DataFrame:
    """Build one OHLC bar for each coin and UTC date that has ticks."""
    bars = resample(index_ticks(price_ticks), ["symbol"], "tick_time", "price", DAY)
    return bars.select(
        "symbol", day_of("bucket_start").alias("bar_date"), *OHLC, "tick_count"
    )


def hourly_prices(price_ticks: DataFrame) -> DataFrame:
    """Return each coin's first price in each UTC hour that has ticks."""
    bars = resample(index_ticks(price_ticks), ["symbol"], "tick_time", "price", HOUR)
    return bars.selectExpr(
        "symbol", "bucket_start AS hour_start", "open_price AS price"
    )


def aligned_prices(price_ticks: DataFrame, coins: Sequence[str]) -> DataFrame:
    """Pivot hourly prices to one column per coin, keeping hours where all ``coins`` have a price."""
    columns = {coin: coin.lower() for coin in coins}
    return align_series(
        hourly_prices(price_ticks), "hour_start", "symbol", "price", columns
    )


def estimate_bar_volatility(bars: DataFrame, textbook: bool = False) -> DataFrame:
    """Estimate each symbol's per-bar volatility from its OHLC ranges.

    By default the open-to-close term is divided by the number of bars, to match the firm's existing
    reports. ``textbook`` gives it the full weight of Garman and Klass (1980) instead.
    """

    def sum_squared_log_ratios(numerator: str, denominator: str) -> Column:
        return F.sum(F.pow(ln(col(numerator) / col(denominator)), 2))

    count = F.count("*")
    weight = (2 * math.log(2) - 1) * (lit(2) if textbook else 1 / count)
    high_low_term = sum_squared_log_ratios("high_price", "low_price")
    open_close_term = sum_squared_log_ratios("close_price", "open_price")
    volatility = sqrt((high_low_term - weight * open_close_term) / (2 * count))
    return bars.groupBy("symbol").agg(
        count.alias("bar_count"), volatility.alias("volatility")
    )


def fit_hedge_betas(price_ticks: DataFrame, hedge: str = "BTC") -> DataFrame:
    """Regress each coin's hourly log returns on those of ``hedge``, over their common hours.

    Ticks are resampled first, so each coin's window partition has one row per hour of history.
    """
    prices = hourly_prices(price_ticks)
    hedge_prices = prices.where(col("symbol") == hedge).selectExpr(
        "hour_start", "price AS hedge"
    )
    price_pairs = lookup(
        prices.where(col("symbol") != hedge), hedge_prices, ["hour_start"], "inner"
    )

    def log_return(price_col: str) -> Column:
        previous_price = lag(price_col).over(
            Window.partitionBy("symbol").orderBy("hour_start")
        )
        return ln(col(price_col) / previous_price)

    def has_variance(col_name: str) -> Column:
        return F.max(col_name) > F.min(col_name)

    return (
        price_pairs.select(
            "symbol", log_return("price").alias("y"), log_return("hedge").alias("x")
        )
        .groupBy("symbol")
        .agg(
            F.count("x").alias("pair_count"),
            regr_intercept("y", "x").alias("alpha"),
            regr_slope("y", "x").alias("beta"),
            when(has_variance("y"), regr_r2("y", "x")).alias("r_squared"),
            has_variance("x").alias("solvable"),
        )
        .where((col("pair_count") >= 3) & col("solvable"))
        .drop("solvable")
    )


def rate_coverage(books: Books) -> DataFrame:
    """Return each coin's index rate time range and the number of days it was held without a rate."""
    holdings = get_nonzero_balances(books).selectExpr(
        "common_currency AS symbol", "date_utc AS day"
    )
    ticks = index_ticks(books.price_ticks).select(
        upper("symbol").alias("symbol"), day_of("tick_time").alias("day"), "tick_time"
    )
    daily_coverage = (
        union_by_name(holdings, ticks)
        .groupBy("symbol", "day")
        .agg(
            bool_or(col("tick_time").isNull()).alias("held"),
            F.min("tick_time").alias("first"),
            F.max("tick_time").alias("last"),
        )
    )
    return daily_coverage.groupBy("symbol").agg(
        F.min("first").alias("first_tick"),
        F.max("last").alias("last_tick"),
        count_if("held").alias("held_days"),
        count_if(col("held") & col("first").isNull()).alias("uncovered_days"),
    )


def largest_coins(daily_marks: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` coins by the aggregator's market-capitalisation rank."""
    ranked_marks = daily_marks.where(
        (col("source") == "aggregator") & col("cap_rank").isNotNull()
    )
    top_coins = top_per_key(
        ranked_marks, ["mark_date"], ["cap_rank", "mark_id"], count, place="place"
    )
    return top_coins.select(
        "mark_date", "place", "symbol", "name", "volume", "cap_rank"
    )


def ohlc_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC bars for each coin."""
    return daily_bars(read_table(spark, data_dir, "price_ticks"))


def price_series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample index rates and derivative marks to 15-minute open, close, max and average prices."""
    ticks = (
        read_table(spark, data_dir, "price_ticks")
        .where(col("feed").isin("index", "venue", "futures") & (col("price") > 0))
        .withColumn("endpoint", null_to_empty("endpoint"))
    )
    series_key = ["feed", "endpoint", "symbol"]
    return resample(ticks, series_key, "tick_time", "price", QUARTER_HOUR).selectExpr(
        *series_key,
        "bucket_start",
        "open_price",
        "close_price",
        "high_price AS max_price",
        "avg_price",
    )


def hourly_price_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first index rate for each coin and hour."""
    return hourly_prices(read_table(spark, data_dir, "price_ticks"))


def aligned_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BTC, ETH and SOL prices aligned by hour."""
    return aligned_prices(
        read_table(spark, data_dir, "price_ticks"), ["BTC", "ETH", "SOL"]
    )


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's daily volatility from its daily OHLC ranges."""
    return estimate_bar_volatility(
        daily_bars(read_table(spark, data_dir, "price_ticks"))
    )


def hedge_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's beta to BTC for hedge sizing."""
    return fit_hedge_betas(read_table(spark, data_dir, "price_ticks"))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's index rate time range and which held currencies are missing rates."""
    return rate_coverage(Books(spark, data_dir))


def top_coins_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by market capitalisation."""
    return largest_coins(read_table(spark, data_dir, "daily_marks"))
