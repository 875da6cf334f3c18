"""Mark prices for listed futures and venue derivatives, hourly or at arbitrary instants.

Ticks with a null price are ignored. Timestamp ties are broken by taking the higher price.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, lit, struct, upper, when

from closebook.functions import evaluate_once
from closebook.functions.instruments import is_derivative
from closebook.functions.times import (
    MICROSECOND,
    at_time,
    day_of,
    from_utc,
    shift,
    to_utc,
)
from closebook.operators.asof import asof_join
from closebook.operators.joins import flag_listed, lookup
from closebook.operators.picks import first_per_key, last_per_key
from closebook.operators.series import HOUR, Grid, Instants
from closebook.plans.trading.instruments import LISTING_KEY, with_definition
from closebook.session import materialise
from closebook.sources.books import Books, read_table

FUTURES_ENDPOINT = "MERF"
HOURLY = Grid(HOUR)

# The window, in Chicago time, in which the exchange publishes daily settlement prices, and how
# close to the window's start an instant must be to use those prices.
SETTLEMENT_OPENS = time(16)
SETTLEMENT_CLOSES = time(23)
SETTLEMENT_TOLERANCE = timedelta(minutes=5)

# The (lookback, lookahead) around an instant within which a tick can be used as its mark.
FUTURES_TOLERANCE = (timedelta(minutes=65), timedelta(minutes=10))
VENUE_TOLERANCE = (timedelta(minutes=6), timedelta(minutes=2))


def futures_marks_at(
    price_ticks: DataFrame, instants: Grid | Instants = HOURLY
) -> DataFrame:
    """Return the price of each listed future at each UTC ``mark_time``.

    Near the 16:00 Chicago cutoff, use the day's first settlement price and omit futures without
    one. At other times, or if no future settled, use the latest traded price within tolerance.
    """
    settlements = instants.near(
        _settlements(price_ticks),
        "opens",
        SETTLEMENT_TOLERANCE - MICROSECOND,
        SETTLEMENT_TOLERANCE,
    )
    trades = instants.near(
        _futures_ticks(price_ticks, "futures"), "tick_time", *FUTURES_TOLERANCE
    )
    latest_trades = last_per_key(trades, ["instant", "symbol"], ["tick_time", "price"])

    # Each window partition holds at most two rows per listed future.
    is_settlement = col("feed") == "settlement"
    any_settled = bool_or(is_settlement).over(Window.partitionBy("instant"))
    return (
        latest_trades.unionByName(settlements.drop("opens"))
        .withColumn("counts", is_settlement | ~any_settled)
        .where("counts")
        .selectExpr("instant AS mark_time", "symbol", "price", "tick_time", "feed")
    )


def venue_marks_at(
    price_ticks: DataFrame, instruments: DataFrame, instants: Grid | Instants = HOURLY
) -> DataFrame:
    """Return each venue's latest mark near each UTC ``mark_time``, with the firm's symbol, if any."""
    venue_key = ["endpoint", "symbol_exch"]
    nearby_ticks = instants.near(
        _venue_ticks(price_ticks), "tick_time", *VENUE_TOLERANCE
    )
    latest_ticks = last_per_key(
        nearby_ticks, ["instant", *venue_key], ["tick_time", "price"]
    )
    marks = with_definition(
        latest_ticks, instruments.where(is_derivative()), ["symbol"], venue_key
    )
    return marks.selectExpr(
        "instant AS mark_time", *venue_key, "symbol", "price", "tick_time"
    )


def with_marks(
    requests: DataFrame, price_ticks: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add the mark for each row's ``endpoint`` and ``symbol`` at that row's UTC ``instant``.

    Pricing rules match :func:`futures_marks_at` and :func:`venue_marks_at`. The as-of join matches
    each row to at most one tick, so this scales to tables of any size. ``price``, ``tick_time`` and
    ``feed`` are null when there is no mark. Only derivatives are kept.
    """
    is_listed = col("endpoint") == FUTURES_ENDPOINT
    instant = col("instant")
    lookback, lookahead = (
        when(is_listed, f).otherwise(v)
        for f, v in zip(FUTURES_TOLERANCE, VENUE_TOLERANCE)
    )
    settlement_start = to_utc(at_time(day_of(from_utc(instant)), SETTLEMENT_OPENS))
    is_near_cutoff = instant.between(
        shift(settlement_start, -SETTLEMENT_TOLERANCE),
        shift(settlement_start, SETTLEMENT_TOLERANCE - MICROSECOND),
    )
    derivative_requests = materialise(
        with_definition(
            requests, instruments, ["instrument_type", "symbol_exch"], how="inner"
        )
        .where(is_derivative())
        .select(
            *requests.columns,
            when(is_listed, upper("symbol"))
            .otherwise(col("symbol_exch"))
            .alias("name"),
            (instant + lookahead).alias("known_until"),
            when(is_listed & is_near_cutoff, settlement_start).alias("opens"),
        )
    )

    futures_ticks = _futures_ticks(price_ticks, "futures").drop("feed")
    quotes = (
        _venue_ticks(price_ticks)
        .where(~is_listed)
        .withColumnRenamed("symbol_exch", "name")
    )
    quotes = quotes.union(futures_ticks.select(lit(FUTURES_ENDPOINT), "*"))
    joined = asof_join(
        derivative_requests,
        quotes,
        ["endpoint", "name"],
        "known_until",
        "tick_time",
        "price",
    )
    feed = when(is_listed, "futures").otherwise("venue").alias("feed")
    tick_mark = when(
        col("tick_time") >= instant - lookback, struct("price", "tick_time", feed)
    )

    settlements = _settlements(price_ticks).selectExpr(
        "opens", "symbol AS name", "struct(price, tick_time, feed) AS settlement"
    )
    return (
        flag_listed(joined, settlements, ["opens"], "any_settled")
        .transform(lookup, settlements, ["opens", "name"])
        .withColumn(
            "mark", when(col("any_settled"), col("settlement")).otherwise(tick_mark)
        )
        .select(*requests.columns, "mark.*")
    )


def _futures_ticks(price_ticks: DataFrame, feed: str) -> DataFrame:
    ticks = price_ticks.where((col("feed") == feed) & col("price").isNotNull())
    return ticks.select(upper("symbol").alias("symbol"), "price", "tick_time", "feed")


def _venue_ticks(price_ticks: DataFrame) -> DataFrame:
    ticks = price_ticks.where(
        "feed = 'venue' AND endpoint IS NOT NULL AND price IS NOT NULL"
    )
    return ticks.selectExpr("endpoint", "symbol AS symbol_exch", "price", "tick_time")


def _settlements(price_ticks: DataFrame) -> DataFrame:
    """Return each future's first settlement tick per day; ``opens`` is the publishing start in UTC."""
    day = day_of("wall_time")
    settlement_start = at_time(day, SETTLEMENT_OPENS)
    settlement_ticks = (
        _futures_ticks(price_ticks, "settlement")
        .withColumn("wall_time", evaluate_once(from_utc("tick_time")))
        .where(
            col("wall_time").between(settlement_start, at_time(day, SETTLEMENT_CLOSES))
        )
        .withColumn("opens", to_utc(settlement_start))
        .drop("wall_time")
    )
    return first_per_key(
        settlement_ticks, ["opens", "symbol"], ["tick_time", -col("price")]
    )


def futures_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly marks for listed futures, using settlement prices at the daily cutoff."""
    return futures_marks_at(read_table(spark, data_dir, "price_ticks"))


def venue_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly marks for venue derivatives."""
    books = Books(spark, data_dir)
    return venue_marks_at(books.price_ticks, books.instruments)


def marks_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each derivative's mark at each of its fill times."""
    books = Books(spark, data_dir)
    fill_times = books.fills.select("fill_time", *LISTING_KEY).distinct()
    requests = fill_times.withColumn("instant", to_utc("fill_time"))
    return with_marks(requests, books.price_ticks, books.instruments)
