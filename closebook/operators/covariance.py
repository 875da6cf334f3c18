"""Covariance matrix computation and principal component analysis (PCA) for many series.

The UDFs use only numpy and Arrow, so this package doesn't need to be installed on executors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name
from closebook.session import stage

TILE_SIZE = 1024


def covariances(df: DataFrame, num_steps: int, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute the sample ``covariance`` of each (``series``, ``other``) pair, including self-pairs.

    ``df`` has at most one ``value`` per ``series`` and ``step``, a zero-based integer index below
    ``num_steps``. Missing rows are treated as 0. The result is empty for fewer than two steps.

    The matrix product is computed in tiles of ``tile_size`` steps and about twice as many series,
    so task size is independent of both the history length and the number of series.
    """
    value = col("value")
    # Covariance is shift-invariant, and shifting avoids precision loss when the mean is large.
    shift = when(count("*") == num_steps, F.min(value)).otherwise(0.0).alias("shift")
    series_shifts = stage(df.where(lit(num_steps > 1)).groupBy("series").agg(shift))
    num_panels = max(math.ceil(series_shifts.count() / tile_size), 1)
    shifted = lookup(df, series_shifts, ["series"], "inner")
    shifted = shifted.withColumn("value", value - col("shift"))
    # Per-series sums go in a separate block, whose products give the mean correction term.
    sums = shifted.groupBy("series").agg(
        F.sum(value).alias("value"), lit(-1).alias("step")
    )
    products = _tile_products(union_by_name(shifted, sums), num_panels, tile_size)

    term = when(col("block") < 0, -col("product") / num_steps).otherwise(col("product"))
    upper = products.groupBy("series", "other").agg(
        (F.sum(term) / (num_steps - 1)).alias("value")
    )
    symmetric_pairs = array_distinct(
        array(array("series", "other"), array("other", "series"))
    )
    return upper.select(explode(symmetric_pairs).alias("pair"), value).selectExpr(
        "pair[0] AS series", "pair[1] AS other", "value AS covariance"
    )


def compute_principal_factors(
    covariance_df: DataFrame, min_variance_ratio: float = 0.0
) -> DataFrame:
    """Compute each series' ``loading`` on each principal ``factor``.

    Factors are the unit eigenvectors of a :func:`covariances` matrix, numbered from 1 by descending
    ``factor_variance`` and signed so that their largest-magnitude loading is positive. Only factors
    whose explained variance ratio exceeds ``min_variance_ratio`` are returned; a matrix with zero
    variance yields none. The eigendecomposition runs in a single task, whose size depends only on
    the number of series.
    """

    def decompose(entries: pa.Table) -> pa.Table:
        names = pc.unique(entries["series"]).sort()
        row_idx, col_idx = (
            pc.index_in(entries[axis], names).to_numpy() for axis in ("series", "other")
        )
        dense = np.zeros((len(names), len(names)))
        dense[row_idx, col_idx] = entries["covariance"].to_numpy()
        variances, vectors = (np.flip(part, axis=-1) for part in np.linalg.eigh(dense))
        ratios = variances / (np.trace(dense) or 1)
        vectors = vectors.T[ratios > min_variance_ratio]
        vectors *= np.sign(
            np.take_along_axis(vectors, abs(vectors).argmax(1, keepdims=True), 1)
        )
        factor_idx, series_idx = np.indices(vectors.shape, np.int32).reshape(2, -1)
        loadings = {
            "factor": factor_idx + 1,
            "series": names.take(series_idx),
            "loading": vectors.ravel(),
        }
        return pa.table(
            loadings
            | {"factor_variance": variances[factor_idx], "share": ratios[factor_idx]}
        )

    schema = "factor int, series string, loading double, factor_variance double, share double"
    return covariance_df.groupBy(lit("all")).applyInArrow(decompose, schema)


def _tile_products(df: DataFrame, num_panels: int, block_size: int) -> DataFrame:
    """Compute the dot ``product`` of each upper-triangle series pair per ``block`` of steps.

    Series are hash-partitioned into panels. A tile covers one block of two panels, or of a single
    panel on the diagonal.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        names = pc.unique(tile["series"]).sort()
        series_idx = pc.index_in(tile["series"], names).to_numpy()
        dense = np.zeros((len(names), block_size))
        panel = np.zeros(len(names))
        dense[series_idx, tile["step"].to_numpy() % block_size] = tile[
            "value"
        ].to_numpy()
        panel[series_idx] = tile["panel"].to_numpy()
        is_diagonal = tile["panel"][0] == tile["partner"][0]
        row_idx, col_idx = np.nonzero(np.triu((panel[:, None] != panel) | is_diagonal))
        block = pa.repeat(tile["block"][0], len(row_idx))
        arrays = [
            block,
            names.take(row_idx),
            names.take(col_idx),
            (dense @ dense.T)[row_idx, col_idx],
        ]
        return pa.table(arrays, ["block", "series", "other", "product"])

    return (
        df.select("series", "step", "value")
        .withColumn("block", floor(col("step") / block_size))
        .withColumn("panel", pmod(xxhash64("series"), lit(num_panels)))
        .withColumn(
            "partner", explode(sequence(lit(0).cast("long"), lit(num_panels - 1)))
        )
        .withColumn("panels", sort_array(array("panel", "partner")))
        .groupBy("block", "panels")
        .applyInArrow(
            multiply_tile, "block long, series string, other string, product double"
        )
    )
