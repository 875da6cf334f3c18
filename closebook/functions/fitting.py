"""Curve fitting and interpolation over small array columns, with one curve per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    flatten,
    get,
    lit,
    reverse,
    struct,
    transform,
    when,
)

from closebook.functions import ColumnOrName, as_column

_POOLS_TYPE = "array<struct<first: int, size: int, weight: double, mean: double>>"


def isotonic_regression(values: ColumnOrName, weights: ColumnOrName) -> Column:
    """Fit a non-decreasing array to ``values``, minimizing the weighted squared error.

    Uses the pool adjacent violators algorithm (Ayer et al., 1955): each value starts a new pool,
    which is merged with preceding pools while their mean is higher. Weights must be positive.
    """

    def make_pool(
        first_index: Column, size: Column, weight: Column, mean: Column
    ) -> Column:
        fields = {"first": first_index, "size": size, "weight": weight, "mean": mean}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def merge_if_violating(current: Column, previous: Column) -> Column:
        weight = previous["weight"] + current["weight"]
        mean = (
            current["mean"]
            + (previous["mean"] - current["mean"]) * previous["weight"] / weight
        )
        merged = make_pool(
            previous["first"], previous["size"] + current["size"], weight, mean
        )
        return when(previous["mean"] > current["mean"], merged).otherwise(current)

    def push_pool(pools: Column, new_pool: Column) -> Column:
        def replace_merged_pools(merged: Column) -> Column:
            return array_append(
                F.filter(pools, lambda pool: pool["first"] < merged["first"]), merged
            )

        return aggregate(
            reverse(pools), new_pool, merge_if_violating, replace_merged_pools
        )

    def init_pool(value: Column, index: Column) -> Column:
        return make_pool(index, lit(1), as_column(weights)[index], value)

    pools = aggregate(
        transform(values, init_pool).cast(_POOLS_TYPE),
        array().cast(_POOLS_TYPE),
        push_pool,
    )
    return flatten(
        transform(pools, lambda pool: array_repeat(pool["mean"], pool["size"]))
    )


def interpolate(xs: ColumnOrName, ys: ColumnOrName, x: ColumnOrName) -> Column:
    """Interpolate linearly at ``x``, or return null if out of range. ``xs`` must be increasing."""
    x = as_column(x)
    right_index = F.size(F.filter(xs, lambda xi: xi < x))
    x0, x1, y0, y1 = (
        get(axis, i) for axis in (xs, ys) for i in (right_index - 1, right_index)
    )
    return when(x1 == x, y1).otherwise(y0 + (y1 - y0) * (x - x0) / (x1 - x0))
