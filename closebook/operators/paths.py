"""Single-destination shortest paths across multiple graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_prepend, col

from closebook.operators.joins import anti_join, lookup
from closebook.operators.picks import first_per_key
from closebook.operators.reshape import union_by_name
from closebook.session import materialise


def find_paths_to(edges: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Find the shortest ``path`` to ``target`` from every other ``node`` that can reach it.

    ``edges`` has one row per graph ``keys``, ``node`` and ``neighbour``, with a ``factor``. A path
    is an array of nodes, and its ``factor`` is the product of its edges' factors. The shortest path
    has the fewest edges, with ties broken lexicographically.

    Runs a breadth-first search from the target, one hop per iteration, until no new node is found.
    Each node keeps only its smallest neighbour in the previous frontier, so the cost scales with
    the number of edges rather than the number of paths.
    """
    node_keys = [*keys, "node"]
    neighbour_keys = [*keys, "neighbour"]
    unvisited = materialise(edges.where(col("node") != target))
    direct_edges = unvisited.where(col("neighbour") == target)
    frontiers = [
        direct_edges.select(
            *node_keys, array("node", "neighbour").alias("path"), "factor"
        )
    ]
    while not frontiers[-1].isEmpty():
        unvisited = materialise(anti_join(unvisited, frontiers[-1], node_keys))
        frontier = frontiers[-1].toDF(*neighbour_keys, "onward_path", "onward_factor")
        next_hops = first_per_key(
            lookup(unvisited, frontier, neighbour_keys, "inner"),
            node_keys,
            ["neighbour"],
        )
        path = array_prepend("onward_path", col("node")).alias("path")
        factor = (col("factor") * col("onward_factor")).alias("factor")
        frontiers.append(materialise(next_hops.select(*node_keys, path, factor)))
    return union_by_name(*frontiers)
