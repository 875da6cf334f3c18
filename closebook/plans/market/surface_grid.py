"""Daily volatility surface interpolated between quoted expiries onto a fixed delta-tenor grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from closebook.functions import evaluate_once
from closebook.functions.fitting import interpolate, isotonic_regression
from closebook.functions.times import midnight, seconds_between
from closebook.operators.series import DAY
from closebook.plans.market.options import fit_smiles, smile_vol_at
from closebook.sources.books import read_table

GRID_DELTAS = (10, 25, 50, 75, 90)
GRID_TENORS = (7, 14, 30, 60, 90, 180)


def build_variance_curves(
    smiles: DataFrame, deltas: Sequence[int] = GRID_DELTAS
) -> DataFrame:
    """Build arrays of ``days`` to expiry and ``variances`` per ``quote_date`` and ``delta_pct``.

    Total variance is squared volatility times days to expiry, with volatility floored at 0. A
    decrease between expiries would allow calendar arbitrage, so isotonic regression makes the
    variances non-decreasing. It is weighted by quote count, so well-quoted expiries move less.
    """
    days = seconds_between(midnight("quote_date"), "expiration") / DAY.total_seconds()
    volatility = greatest(smile_vol_at(col("delta_pct") / 100), lit(0.0))
    expiry = struct(
        days.alias("days"), (volatility**2 * days).alias("variance"), "quote_count"
    )
    monotonic_variances = isotonic_regression(
        col("expiries.variance"), col("expiries.quote_count")
    )
    return (
        smiles.withColumn("delta_pct", _explode_distinct(deltas))
        .groupBy("quote_date", "delta_pct")
        .agg(sort_array(collect_list(expiry)).alias("expiries"))
        .withColumn("variances", evaluate_once(monotonic_variances))
        .select("quote_date", "delta_pct", "expiries.days", "variances")
    )


def surface_grid(
    price_ticks: DataFrame,
    deltas: Sequence[int] = GRID_DELTAS,
    tenors: Sequence[int] = GRID_TENORS,
) -> DataFrame:
    """Compute each day's implied volatility ``iv`` at the given deltas and tenors.

    Volatility and deltas are in percent, and tenors in days. Total variance is interpolated
    linearly between expiries. Outside the quoted range, the nearest expiry's volatility is used and
    the point is flagged as ``extrapolated``.
    """
    if min(tenors) <= 0:
        raise ValueError("a tenor must be at least one day")
    tenor = col("tenor_days")
    interpolated_variance = interpolate("days", "variances", tenor) / tenor
    nearest_index = when(tenor < col("days")[0], 1).otherwise(-1)
    extrapolated_variance = element_at("variances", nearest_index) / element_at(
        "days", nearest_index
    )
    curves = build_variance_curves(fit_smiles(price_ticks), deltas)
    return curves.withColumn("tenor_days", _explode_distinct(tenors)).select(
        "quote_date",
        "delta_pct",
        "tenor_days",
        sqrt(coalesce(interpolated_variance, extrapolated_variance)).alias("iv"),
        interpolated_variance.isNull().alias("extrapolated"),
        size("days").alias("expiry_count"),
    )


def _explode_distinct(values: Sequence[int]) -> Column:
    return explode(lit(sorted(set(values))))


def vol_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's volatility at five deltas and six tenors, free of calendar arbitrage."""
    return surface_grid(read_table(spark, data_dir, "price_ticks"))
