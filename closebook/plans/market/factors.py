"""Covariance matrix and principal factors of hourly coin returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, ln, struct, when

from closebook.functions.amounts import null_to_zero
from closebook.functions.times import MICROSECOND, to_epoch_micros
from closebook.operators.covariance import covariances, compute_principal_factors
from closebook.operators.numbering import with_preceding_aggregates
from closebook.operators.series import HOUR
from closebook.plans.market.rates import hourly_prices
from closebook.session import materialise

# Explained variance ratios and loadings below this threshold are rounding noise.
NEGLIGIBLE_THRESHOLD = 0.000001


def compute_return_covariances(price_ticks: DataFrame) -> DataFrame:
    """Compute the ``covariance`` of hourly log returns for each ``symbol``, ``other_symbol`` pair.

    Prices are implicitly forward-filled, so a coin's return is 0 in hours without a tick, as it is
    before its first price. Those hours need no rows. The result is empty if the ticks span fewer
    than three hourly buckets.
    """
    hour = call_function("div", to_epoch_micros("hour_start"), lit(HOUR // MICROSECOND))
    prices = materialise(
        hourly_prices(price_ticks).select("symbol", hour.alias("hour"), "price")
    )
    first_hour, last_hour = prices.agg(
        null_to_zero(F.min("hour")), null_to_zero(F.max("hour"))
    ).first()
    lagged_prices = with_preceding_aggregates(
        prices, ["symbol"], ["hour"], before=(F.max, struct("hour", "price"))
    )
    # The first hour has no return. Group it with the second hour so that no coin is dropped.
    step = greatest(col("hour") - first_hour - 1, lit(0)).alias("step")
    returns = lagged_prices.groupBy(col("symbol").alias("series"), step).agg(
        null_to_zero(F.sum(ln(col("price") / col("before.price")))).alias("value")
    )
    matrix = covariances(materialise(returns), last_hour - first_hour)
    return matrix.toDF("symbol", "other_symbol", "covariance")


def compute_return_factors(matrix: DataFrame) -> DataFrame:
    """Compute each coin's ``loading`` on every principal factor of a covariance matrix.

    ``matrix`` is the output of :func:`compute_return_covariances`. Factor 1 explains the largest
    share of total variance and usually represents the overall market.
    """
    factors = compute_principal_factors(
        matrix.toDF("series", "other", "covariance"), NEGLIGIBLE_THRESHOLD
    )
    loading = when(F.abs("loading") >= NEGLIGIBLE_THRESHOLD, col("loading")).otherwise(
        0.0
    )
    column_renames = {"series": "symbol", "share": "explained_share"}
    return factors.withColumn("loading", loading).withColumnsRenamed(column_renames)
