"""Merkle trees of any size that store only every ``stride``-th level.

Nodes on a stored level are grouped into aligned subtrees, each rooted at one node of the next
stored level. Intermediate levels are recomputed on demand, within a single row per subtree.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from closebook.functions import ColumnOrName, as_column
from closebook.operators.joins import lookup


def digest(*cols: ColumnOrName) -> Column:
    """Return the SHA-256 of the concatenated string columns as lowercase hex."""
    return sha2(concat(*cols), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root from a leaf and its proof: each level's siblings ``before`` and ``after``."""
    return aggregate(
        proof, leaf, lambda node, step: digest(step["before"], node, step["after"])
    )


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as one Parquet table for every ``stride``-th level up to ``height``.

    Each node has a ``tree``, a ``position`` in its level, that level's ``width`` and a ``digest``.
    Each group of ``arity`` consecutive nodes (the last may be smaller) is hashed into a parent until
    one node remains. A tree shorter than ``height`` repeats its root on the remaining levels.
    """

    spark: SparkSession
    path: str
    arity: int
    stride: int
    height: int = 0

    def grow(self, leaves_df: DataFrame) -> MerkleForest:
        """Write the leaves, then compute and write each stored level from the previous one."""
        leaves_df.write.parquet(self._folder(0))
        max_width = self.nodes(0).agg(F.max("width")).first()[0] or 0
        height = 0
        while self.arity**height < max_width:
            self._subtrees(self.nodes(height)).select(
                "tree",
                col("subtree").alias("position"),
                (self._above(col("width") - 1, self.stride) + 1).alias("width"),
                element_at("levels", -1)[0].alias("digest"),
            ).write.parquet(self._folder(height + self.stride))
            height += self.stride
        return replace(self, height=height)

    def nodes(self, level: int) -> DataFrame:
        """Read the nodes of a stored level."""
        return self.spark.read.parquet(self._folder(level))

    def tops(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return self.nodes(self.height).select("tree", "digest")

    def prove(self, leaves_df: DataFrame, root_proofs_df: DataFrame) -> DataFrame:
        """Add a ``proof`` to materialised rows that identify a leaf by ``tree`` and ``position``.

        ``root_proofs_df`` holds the ``proof`` for the root of each ``tree``, plus any other columns
        to propagate. Only subtrees above the requested leaves are recomputed, once each, top-down.
        Partial proofs are therefore shuffled once per subtree, and full proofs exist only in the
        result.
        """
        join_keys = ["tree", "subtree"]
        parents_df = root_proofs_df.withColumn("subtree", lit(0).cast("long"))
        for level in reversed(range(self.stride, self.height, self.stride)):
            subtrees_df = lookup(
                self._needed(level, leaves_df), parents_df, join_keys, nulls_match=True
            )
            start = col("subtree") * self.arity**self.stride
            node_position = explode(sequence(start, start + size(col("levels")[0]) - 1))
            parents_df = self._with_siblings(
                subtrees_df.withColumn("position", node_position)
            )
            parents_df = parents_df.withColumnRenamed("position", "subtree")
        subtrees_df = lookup(
            self._needed(0, leaves_df), parents_df, join_keys, nulls_match=True
        )
        keyed_leaves_df = leaves_df.withColumn(
            "subtree", self._above("position", self.stride)
        )
        return self._with_siblings(
            lookup(keyed_leaves_df, subtrees_df, join_keys, nulls_match=True)
        )

    def _needed(self, level: int, leaves_df: DataFrame) -> DataFrame:
        """Recompute the subtrees that start at a stored level and cover any requested leaf."""
        ancestors_df = leaves_df.select(
            "tree", self._above("position", level + self.stride).alias("up")
        )
        nodes_df = self.nodes(level).withColumn(
            "up", self._above("position", self.stride)
        )
        matched_df = lookup(
            nodes_df,
            ancestors_df.distinct(),
            ["tree", "up"],
            "left_semi",
            nulls_match=True,
        )
        return self._subtrees(matched_df).drop("width")

    def _subtrees(self, nodes_df: DataFrame) -> DataFrame:
        """Return one row per aligned ``subtree``, with the digests of its ``levels``, bottom-up."""
        ordered_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        level_spans = F.filter(self._spans(), lambda span: span < col("width"))

        def append_parent_level(levels: Column, _: Column) -> Column:
            level = element_at(levels, -1)
            starts = sequence(lit(1), size(level), lit(self.arity))
            groups = transform(starts, lambda start: F.slice(level, start, self.arity))
            return array_append(
                levels, transform(groups, lambda g: digest(array_join(g, "")))
            )

        subtree = self._above("position", self.stride).alias("subtree")
        levels = aggregate(
            level_spans, array(ordered_digests), append_parent_level
        ).alias("levels")
        return nodes_df.groupBy("tree", "width", subtree).agg(levels)

    def _with_siblings(self, df: DataFrame) -> DataFrame:
        """Prepend a node's sibling path within its subtree to the proof, then drop the subtree."""
        local_position = col("position") % self.arity**self.stride

        def get_siblings(level: Column, level_index: Column) -> Column:
            node_index = call_function(
                "div", local_position, self._spans()[level_index]
            ).cast("int")
            child_index = node_index % self.arity
            before = array_join(
                F.slice(level, node_index - child_index + 1, child_index), ""
            )
            after = array_join(
                F.slice(level, node_index + 2, self.arity - 1 - child_index), ""
            )
            return struct(before.alias("before"), after.alias("after"))

        steps = transform(F.slice("levels", 1, array_size("levels") - 1), get_siblings)
        return df.withColumn("proof", concat(steps, "proof")).drop("levels", "subtree")

    def _spans(self) -> Column:
        """Return how many stored nodes one node covers at each level below the next stored one."""
        return lit([self.arity**level_index for level_index in range(self.stride)])

    def _above(self, position: ColumnOrName, n_levels: int) -> Column:
        return call_function("div", as_column(position), lit(self.arity**n_levels))

    def _folder(self, level: int) -> str:
        return f"{self.path}/level-{level}"
