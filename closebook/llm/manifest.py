"""Merkle manifest of a dataset: one root hash over all rows, with an inclusion proof for each.

Each language has a Merkle tree of its rows, ordered by ID. The roots of those trees (subroots),
ordered by language, are the leaves of a top-level tree (``crown``), whose root is the manifest root.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, struct, when

from closebook.files import Folder
from closebook.functions import as_column
from closebook.llm.merkle_trees import MerkleForest, digest, compute_root_from_proof
from closebook.operators.joins import lookup
from closebook.operators.numbering import with_row_position
from closebook.operators.picks import first_per_key
from closebook.session import stage

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_EMPTY_PROOF_SQL = "cast(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = (as_column(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return digest(*(coalesce(field, lit("-")) for field in length_prefixed))


def write_manifest(
    docs_df: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    arity: int = 2,
    stride: int = 5,
) -> Manifest:
    """Hash ``fields`` of every row and write every ``stride``-th tree level to a new directory.

    Texts of any length are hashed in full on the map side, so only digests are shuffled. Null
    languages and IDs sort first. Rows with the same ID are ordered by digest, and each duplicate row
    gets its own leaf. The root is ``None`` for empty input. The header is written last, so any
    manifest that can be opened is complete.
    """
    if arity < 2 or stride < 1:
        raise ValueError(
            "a node has two children or more, and a stride is at least one level"
        )
    spark = docs_df.sparkSession
    leaves_df = docs_df.select(
        col("lang").alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
    )
    leaves_df = with_row_position(stage(leaves_df), ["tree"], ["doc_id", "digest"])
    lang_trees = MerkleForest(spark, f"{path}/trees", arity, stride).grow(leaves_df)
    subroots_df = (
        lang_trees.tops().toDF("lang", "digest").withColumn("tree", lit("crown"))
    )
    top_tree = MerkleForest(spark, f"{path}/crown", arity, stride)
    top_tree = top_tree.grow(with_row_position(subroots_df, ["tree"], ["lang"]))
    header = {
        "root": top_tree.tops().agg(F.max("digest")).first()[0],
        "fields": list(fields),
        "shape": {"arity": arity, "stride": stride},
        "heights": {"trees": lang_trees.height, "crown": top_tree.height},
    }
    Folder(spark, path).create_text(_HEADER_FILE, json.dumps(header))
    return Manifest(spark, path)


class Manifest:
    """A stored manifest. Check its ``root`` against a trusted copy before relying on it."""

    def __init__(self, spark: SparkSession, path: str):
        header = json.loads(Folder(spark, path).read_text(_HEADER_FILE))
        self.root: str | None = header["root"]
        self.fields: list[str] = header["fields"]
        self._trees, self._crown = (
            MerkleForest(
                spark,
                f"{path}/{name}",
                **header["shape"],
                height=header["heights"][name],
            )
            for name in ("trees", "crown")
        )

    def proofs(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return ``leaf``, ``subroot``, ``root`` and ``proof`` for all rows or the given IDs."""
        leaves_df = self._leaves()
        if ids_df is not None:
            leaves_df = stage(_filter_by_doc_id(leaves_df, ids_df, "left_semi"))
        return self._proven(leaves_df).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs_df: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` columns, ``folded_root`` and ``verified`` for each input row.

        A row is verified if hashing its digest with the stored siblings reproduces the root. If an
        ID has several leaves, the first with a matching digest is used, falling back to the first
        for that ID. A row with an unknown ID has no proof and fails verification.
        """
        leaves_df = self._leaves()
        order_by = ["tree", "position"]
        leaf_struct = struct(*order_by, "leaf")
        by_digest_df = (
            first_per_key(leaves_df, ["leaf"], order_by)
            .select("leaf", leaf_struct)
            .toDF("own", "equal")
        )
        by_id_df = first_per_key(leaves_df, ["doc_id"], order_by).select(
            "doc_id", leaf_struct.alias("named")
        )
        joined_df = (
            docs_df.select("doc_id", leaf_digest(self.fields).alias("own"))
            .transform(lookup, by_digest_df, ["own"])
            .transform(lookup, by_id_df, ["doc_id"], nulls_match=True)
            .withColumn("place", coalesce("equal", "named"))
        )
        proofs_df = self._proven(stage(joined_df.select("doc_id", "own", "place.*")))
        computed_root = compute_root_from_proof("own", "proof").alias("folded_root")
        result_df = proofs_df.select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        )
        root_matches = col("folded_root") == col("root")
        return result_df.withColumn("verified", root_matches.eqNullSafe(True))

    def missing_from(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for manifest rows whose ID is missing from ``docs_df``."""
        return _filter_by_doc_id(self._leaves(), docs_df, "left_anti").select(
            "doc_id", "leaf"
        )

    def differences(self, docs_df: DataFrame) -> DataFrame:
        """Return each differing ``doc_id`` and its ``problem``: changed, added or lost."""
        change_type = (
            when(col("leaf").isNull(), "added").otherwise("changed").alias("problem")
        )
        failed_df = (
            self.verify(docs_df).where("NOT verified").select("doc_id", change_type)
        )
        return failed_df.union(self.missing_from(docs_df).select("doc_id", lit("lost")))

    def _leaves(self) -> DataFrame:
        return self._trees.nodes(0).selectExpr(
            "doc_id", "tree", "position", "digest AS leaf"
        )

    def _proven(self, leaves_df: DataFrame) -> DataFrame:
        subroots_df = self._crown.nodes(0).selectExpr(
            "tree", "position", "lang", "digest AS subroot"
        )
        empty_proof_df = self._crown.tops().selectExpr(
            "tree", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        subroot_proofs_df = self._crown.prove(subroots_df, empty_proof_df).selectExpr(
            "lang AS tree", "subroot", "proof"
        )
        return self._trees.prove(leaves_df, subroot_proofs_df).withColumn(
            "root", lit(self.root).cast("string")
        )


def _filter_by_doc_id(leaves_df: DataFrame, docs_df: DataFrame, how: str) -> DataFrame:
    return lookup(
        leaves_df,
        docs_df.select("doc_id").distinct(),
        ["doc_id"],
        how,
        nulls_match=True,
    )
