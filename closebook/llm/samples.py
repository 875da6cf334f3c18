"""Bounded, deterministic stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from closebook.llm.words import sanitize_text

_HASH_RANGE = 1 << 53
_OVERSAMPLING = 2


@dataclass(frozen=True)
class Sample:
    """Distinct ``text`` and ``label`` pairs, with each label's row count before sampling."""

    rows: DataFrame
    population: dict

    def collect(self, bytes_per_label: int) -> pa.Table:
        """Collect whole texts in hash order until each label reaches ``bytes_per_label``."""
        label_window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
        num_bytes = octet_length("text")
        return (
            self.rows.withColumn(
                "bytes_before", F.sum(num_bytes).over(label_window) - num_bytes
            )
            .where(col("bytes_before") < bytes_per_label)
            .toArrow()
            .sort_by(
                [(name, "ascending") for name in ("label", "bytes_before", "text")]
            )
        )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def sample_by_column(
    docs: DataFrame, label_col: str, per_label: int, max_labels: int
) -> Sample:
    """Sample up to ``per_label`` distinct texts for each value of ``label_col``, dropping nulls.

    Raises ``ValueError`` if there are more than ``max_labels`` distinct labels.
    """
    labelled_texts = docs.select(
        sanitize_text().alias("text"), col(label_col).alias("label")
    ).dropna()
    return Sample(
        *_sample_keys_per_label(labelled_texts, "text", per_label, max_labels)
    )


def sample_by_table(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> Sample:
    """Sample the distinct texts of up to ``per_label`` documents for each of labels 0 and 1.

    Ids are sampled first and broadcast to avoid shuffling the corpus. Null texts become empty.
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_ids, population = _sample_keys_per_label(
        doc_labels.where(col("label").isin(0, 1)), "doc_id", per_label, 2
    )
    texts = docs.select("doc_id", coalesce(sanitize_text(), lit("")).alias("text"))
    sampled_texts = (
        texts.join(broadcast(sampled_ids), "doc_id").select("text", "label").distinct()
    )
    return Sample(sampled_texts, population)


def _sample_keys_per_label(
    df: DataFrame, key: str, per_label: int, max_labels: int
) -> tuple[DataFrame, dict]:
    """Return each label's distinct keys with the smallest hashes, and its total row count.

    Pre-filtering on the hash reduces each label's rows before they are shuffled to a single task.
    """
    label_stats = df.groupBy("label").agg(F.count("*"), approx_count_distinct(key))
    label_stats = collect_at_most(label_stats, max_labels, "labels")
    if not label_stats:
        return df.limit(0), {}
    fractions = map_from_arrays(
        lit([label for label, _, _ in label_stats]),
        lit(
            [
                _OVERSAMPLING * (per_label + 10) / max(num_keys, 1)
                for _, _, num_keys in label_stats
            ]
        ),
    )
    uniform_hash = pmod(xxhash64(key, lit("sample")), lit(_HASH_RANGE)) / _HASH_RANGE
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform_hash, key))
    candidates = df.where(uniform_hash < fractions[col("label")]).distinct()
    sampled = (
        candidates.withColumn("place", rank)
        .where(col("place") <= per_label)
        .drop("place")
    )
    return sampled, {label: count for label, count, _ in label_stats}
