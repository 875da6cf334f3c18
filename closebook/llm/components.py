"""Connected components, computed over a Spark edge table or locally within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from closebook.operators.joins import lookup
from closebook.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``id`` to its ``root``, the smallest id in its component.

    Roots have no row of their own. ``edges`` has two id columns, in either order. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., 2014), which takes a
    logarithmic number of iterations in practice. Both steps use only aggregations and joins, so no
    task has to collect a node's adjacency list.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        large_star = lookup(
            edges, _find_min_neighbours(edges).toDF("root", "smallest"), ["root"]
        )
        edges = _orient_edges(large_star.select("id", coalesce("smallest", "root")))
        small_star = lookup(edges, _find_min_neighbours(edges), ["id"], "inner")
        edges = _orient_edges(
            small_star.select(explode(array("id", "root")), "smallest")
        )
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` for each row's ``id``, defaulting to the id itself."""
    return lookup(df, components, ["id"]).withColumn("root", coalesce("root", "id"))


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id reachable from each position, given edges as indices into ``ids``.

    Emitting roots instead of edges limits a task to one row per id, however many pairs it found.
    """
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    left, right = inverse[left], inverse[right]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return unique_ids[parents[inverse]]


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").where(col("a") != col("b"))
    oriented = pairs.select(
        greatest("a", "b").alias("id"), least("a", "b").alias("root")
    )
    return materialise(oriented.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return nodes.where("points = 1 AND links > 1").count() == 0
