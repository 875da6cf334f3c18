"""Position risk: exposure by underlying and PnL under historical price scenarios."""

from __future__ import annotations

from datetime import time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    element_at,
    explode,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from closebook.functions.accounts import holding_account
from closebook.functions.amounts import null_to_zero, total
from closebook.functions.instruments import DERIVATIVE_TYPES, LISTED_FUTURE
from closebook.functions.text import blank_to_null
from closebook.functions.times import at_time, day_of, to_utc
from closebook.operators.days import Calendar
from closebook.operators.joins import keep_listed, lookup
from closebook.operators.series import QUARTER_HOUR, bucket_start
from closebook.period import DEFAULT_CUT
from closebook.plans.market.rates import index_ticks
from closebook.plans.positions.position_file import all_positions
from closebook.plans.positions.snapshots import net_open_positions
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.marks import mark_table
from closebook.sources.books import Books


def underlying_exposure(positions: DataFrame) -> DataFrame:
    """Compute long, short and net notional per underlying from a position file.

    Each account is netted first, margin loans included, so a hedged account adds to neither side.
    """
    underlying = coalesce(blank_to_null("underlying"), lit("UNKNOWN")).alias(
        "underlying"
    )
    is_derivative = col("instrument_type").isin(*DERIVATIVE_TYPES, LISTED_FUTURE)
    per_account = positions.groupBy(
        "report_day", underlying, holding_account("account")
    ).agg(
        total("notional").alias("net"),
        total("notional", is_derivative).alias("derivatives"),
    )
    long = total("net", col("net") > 0)
    short = total("net", col("net") < 0)
    return per_account.groupBy("report_day", "underlying").agg(
        long.alias("long_notional"),
        short.alias("short_notional"),
        (long + short).alias("net_notional"),
        total("derivatives").alias("derivative_notional"),
    )


def scenario_pnl(
    positions: DataFrame, marks: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute each account's scenario PnL by historical simulation over recent daily returns.

    Returns are stored as one array per underlying. An account's PnL is the exposure-weighted sum
    of those arrays, with at most ``lookback_days`` elements. Exposures are shuffled before the join
    to returns, and rows are never exploded by scenario. ``pnl_5pct`` is the 95% value at risk.
    """
    mark_days = Calendar.of(marks, "mark_date").days
    scenarios = Calendar(tuple(b for a, b in pairwise(mark_days) if (b - a).days == 1))

    keys = ["report_day", "account"]
    count = col("count")
    profits = col("profits")
    start_date = date_sub("report_day", lookback_days - 1)
    returns = F.slice("returns", scenarios.count_before(start_date) + 1, count).alias(
        "returns"
    )
    priced_exposure = when(col("returns").isNotNull(), struct("exposure", returns))
    account_exposures = (
        positions.where(col("underlying").isNotNull())
        .repartition(*keys)
        .groupBy(*keys, "underlying")
        .agg(F.sum("notional").alias("exposure"))
        .withColumn("count", scenarios.count_between(start_date, "report_day"))
        .where(count > 0)
        .transform(lookup, _daily_returns(marks, scenarios), ["underlying"])
        .groupBy(*keys, "count")
        .agg(collect_list(priced_exposure).alias("exposures"))
    )

    def accumulate_pnl(acc: Column, entry: Column) -> Column:
        return zip_with(
            acc, entry["returns"], lambda pnl, ret: pnl + entry["exposure"] * ret
        )

    pnl_by_scenario = aggregate(
        "exposures", array_repeat(lit(0.0), count), accumulate_pnl
    )
    return account_exposures.withColumn("profits", sort_array(pnl_by_scenario)).select(
        *keys,
        count.cast("bigint").alias("scenario_count"),
        element_at(profits, 1).alias("worst_pnl"),
        element_at(profits, ceil(count / 20).cast("int")).alias("pnl_5pct"),
        element_at(profits, -1).alias("best_pnl"),
    )


def underlying_rates(
    positions: DataFrame,
    price_ticks: DataFrame,
    cutoff: time = DEFAULT_CUT,
    lookback_days: int = 2,
) -> DataFrame:
    """Return 15-minute highs of each held underlying for the ``lookback_days`` up to each cutoff.

    Ticks are aggregated into buckets before being exploded by report day. Ticks exactly at a
    bucket's start are grouped separately, as only they count in the bucket starting at the cutoff.
    """
    if cutoff.minute % 15 or cutoff.second or cutoff.microsecond:
        raise ValueError(f"the cut must lie on a quarter hour, not at {cutoff}")
    highs = (
        index_ticks(price_ticks)
        .withColumn("bucket_start", bucket_start("tick_time", QUARTER_HOUR))
        .groupBy("symbol", "bucket_start", col("tick_time") == col("bucket_start"))
        .agg(F.max("price").alias("price"), F.max("tick_time").alias("tick_time"))
    )
    tick_day = day_of("tick_time")
    cutoff_utc = to_utc(at_time("report_day", cutoff))
    candidate_days = sequence(date_sub(tick_day, 1), date_add(tick_day, lookback_days))
    age = cutoff_utc - col("tick_time")
    rates = (
        highs.withColumn("report_day", explode(candidate_days))
        .where(age.between(timedelta(0), timedelta(days=lookback_days)))
        .groupBy("report_day", col("symbol").alias("underlying"), "bucket_start")
        .agg(F.max("price").alias("max_price"))
    )
    return keep_listed(rates, positions, ["report_day", "underlying"])


def _daily_returns(marks: DataFrame, scenarios: Calendar) -> DataFrame:
    """Build a ``returns`` array per underlying, with one element per scenario day.

    A return is 0 if that day's or the previous day's mark is missing or not positive.
    """

    def compute_return(day: Column) -> Column:
        mark, prev_mark = (try_element_at("marks", d) for d in (day, date_sub(day, 1)))
        return null_to_zero(mark / prev_mark - 1)

    return (
        marks.where(col("mark") > 0)
        .groupBy(col("currency").alias("underlying"))
        .agg(map_from_entries(collect_list(struct("mark_date", "mark"))).alias("marks"))
        .select(
            "underlying",
            transform(scenarios.as_array(), compute_return).alias("returns"),
        )
    )


def exposure_by_underlying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm's long, short and net exposure by report day and underlying."""
    return underlying_exposure(all_positions(Holdings(Books(spark, data_dir))))


def historical_scenario_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's worst loss and 95% value at risk from the past year's returns."""
    books = Books(spark, data_dir)
    return scenario_pnl(net_open_positions(books), mark_table(books))


def held_underlying_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two days of 15-minute index rates for the underlyings of each day's open positions."""
    books = Books(spark, data_dir)
    return underlying_rates(net_open_positions(books), books.price_ticks)
