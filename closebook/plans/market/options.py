"""Implied volatility from option quotes: the raw surface and a fitted smile."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    datediff,
    sqrt,
    try_divide,
)

from closebook.functions.times import day_of
from closebook.operators.joins import lookup
from closebook.operators.picks import keep_latest
from closebook.operators.series import MINUTE, QUARTER_HOUR, Grid, Instants
from closebook.sources.books import read_table

QUARTER_HOURLY = Grid(QUARTER_HOUR)

# Options near expiry or far out of the money are too thinly quoted to be reliable.
MIN_DAYS_TO_EXPIRY = 3
MIN_DELTA, MAX_DELTA = 0.04, 0.96
MAX_STRIKE = 60000

# A smile fit requires this many distinct deltas, including one beyond each wing threshold.
MIN_SMILE_DELTAS = 5
SMILE_WINGS = (0.4, 0.6)
SMILE_KEY = ("quote_date", "expiration")


def vol_surface(
    price_ticks: DataFrame,
    instants: Grid | Instants = QUARTER_HOURLY,
    lookback: timedelta = MINUTE,
    max_strike: float = MAX_STRIKE,
) -> DataFrame:
    """Return each option's latest valid quotes within ``lookback`` of each instant, keeping ties."""
    quotes = price_ticks.where(
        (col("feed") == "option")
        & (col("delta") >= MIN_DELTA)
        & (col("strike") <= max_strike)
    )
    recent_quotes = instants.near(quotes, "tick_time", lookback, timedelta(0))
    recent_quotes = recent_quotes.withColumnRenamed("instant", "surface_time")
    days_to_expiry = _days_to_expiry("surface_time").alias("days_to_expiry")
    valid_quotes = recent_quotes.select(
        "surface_time",
        "symbol",
        "tick_time",
        "strike",
        "delta",
        days_to_expiry,
        "mark_iv",
    ).where(col("days_to_expiry") >= MIN_DAYS_TO_EXPIRY)
    return keep_latest(valid_quotes, ["surface_time", "symbol"], "tick_time")


def fit_smiles(price_ticks: DataFrame) -> DataFrame:
    """Fit ``atm_iv + slope * x + curvature * x^2`` per day and expiry, where x = delta - 0.5.

    The least-squares solution needs only means and covariances, which support partial aggregation.
    """
    cov = covar_pop
    determinant = cov("x", "x") * cov("x2", "x2") - cov("x", "x2") * cov("x", "x2")
    slope = try_divide(
        cov("x2", "x2") * cov("x", "y") - cov("x", "x2") * cov("x2", "y"), determinant
    )
    curvature = try_divide(
        cov("x", "x") * cov("x2", "y") - cov("x", "x2") * cov("x", "y"), determinant
    )
    has_delta_coverage = (
        (count_distinct("delta") >= MIN_SMILE_DELTAS)
        & (F.min("delta") < SMILE_WINGS[0])
        & (F.max("delta") > SMILE_WINGS[1])
    )
    return (
        _smile_quotes(price_ticks)
        .groupBy(*SMILE_KEY)
        .agg(
            count("*").alias("quote_count"),
            (avg("y") - slope * avg("x") - curvature * avg("x2")).alias("atm_iv"),
            slope.alias("slope"),
            curvature.alias("curvature"),
            has_delta_coverage.alias("well_covered"),
        )
        .where("well_covered")
        .drop("well_covered")
    )


def smile_vol_at(delta: Column) -> Column:
    """Evaluate a volatility smile from :func:`fit_smiles` at the given delta."""
    x = delta - 0.5
    return col("atm_iv") + col("slope") * x + col("curvature") * (x * x)


def fit_smiles_with_rmse(price_ticks: DataFrame) -> DataFrame:
    """Return the :func:`fit_smiles` results with each fit's root mean squared error.

    This takes a second pass, because deriving RMSE from covariances suffers catastrophic
    cancellation when the fit is good.
    """
    fits = fit_smiles(price_ticks)
    rmse = sqrt(avg(F.pow(col("y") - smile_vol_at(col("delta")), 2))).alias("rmse")
    quotes = lookup(_smile_quotes(price_ticks), fits, SMILE_KEY, "inner")
    return quotes.groupBy(*fits.columns).agg(rmse)


def _smile_quotes(price_ticks: DataFrame) -> DataFrame:
    x = col("delta") - 0.5
    return price_ticks.where(
        (col("feed") == "option")
        & col("mark_iv").isNotNull()
        & col("delta").between(MIN_DELTA, MAX_DELTA)
        & (_days_to_expiry("tick_time") >= MIN_DAYS_TO_EXPIRY)
    ).select(
        day_of("tick_time").alias("quote_date"),
        "expiration",
        "delta",
        x.alias("x"),
        (x * x).alias("x2"),
        col("mark_iv").alias("y"),
    )


def _days_to_expiry(time_col: str) -> Column:
    return datediff(day_of("expiration"), day_of(time_col))


def option_vol_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied volatility surface at 15-minute intervals."""
    return vol_surface(read_table(spark, data_dir, "price_ticks"))


def vol_smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic volatility smile for each day and expiry."""
    return fit_smiles_with_rmse(read_table(spark, data_dir, "price_ticks"))
