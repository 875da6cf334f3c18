"""Sample sources to target weights with the cube method (Deville and Tillé, 2004).

If a source's target is 1.3 times its size, each document is included once, and a second time with
probability 0.3. Bernoulli sampling would miss the target by a few long documents. The cube method
instead runs a random walk on the inclusion probabilities, preserving the expected word and document
counts, until all but a few are 0 or 1 (the flight phase). The rest are rounded to minimise the
imbalance (the landing phase).

The flight phase runs in blocks of bounded size. Undecided documents are regrouped into new blocks
each round until a source has a single block, where the landing phase runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from closebook.functions.amounts import null_to_zero, total
from closebook.llm.ragged import find_run_offsets
from closebook.llm.words import WORD_PATTERN
from closebook.operators.joins import lookup
from closebook.operators.numbering import with_row_position, with_preceding_aggregates
from closebook.operators.reshape import union_by_name
from closebook.session import materialise, stage

LANDING_UNITS = 10

# Each block carries over enough units to balance a large unit that it left undecided.
_CARRYOVER_UNITS = 2 * LANDING_UNITS
_UNIT_KEY = ["source", "doc_id"]
# Two constraints can fix two units, so perturbing three always leaves a feasible direction.
_PERTURBATION = (1.0, 0.01, 0.0001)
_TOLERANCE = 1e-9
# Landing cost of being off by one document, as a fraction of the mean document's word count.
_COUNT_PRIORITY = 0.05


@dataclass(frozen=True)
class CorpusStats:
    """Per-document and per-source corpus statistics.

    ``rows`` has each document's ``doc_id``, ``source`` and ``size``. ``sources`` has each ``source``
    with its word count (``source_size``) and document count (``source_documents``).
    """

    rows: DataFrame
    sources: DataFrame


def compute_corpus_stats(docs_df: DataFrame) -> CorpusStats:
    """Count words per document and source. Null text counts as 0; null sources form one group."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes_df = materialise(
        docs_df.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        )
    )
    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("source_documents")
    return CorpusStats(sizes_df, stage(sizes_df.groupBy("source").agg(*agg_exprs)))


def assign_cyclic_weights(stats: CorpusStats, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources_df = stats.sources.withColumn("corpus", lit(0))
    ranked_df = with_row_position(sources_df, ["corpus"], [asc_nulls_last("source")])
    weight = lit([float(w) for w in weights])[F.col("position") % len(weights)]
    return ranked_df.select("source", weight.alias("weight"))


def compute_source_targets(
    stats: CorpusStats, weights_df: DataFrame, budget: float = 1.0, max_repeats: int = 2
) -> DataFrame:
    """Split ``budget`` times the corpus word count by ``weight`` into a ``target`` per ``source``.

    Each target is capped at ``max_repeats`` times the source size. The excess is redistributed by
    weight, or left unallocated if every source is capped. A source without a weight gets 0.

    Sources reach their cap in order of size per unit weight. Each capped source raises the words per
    unit weight of the others, so the final rate is the maximum over all split points in that order.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    positive_weights_df = (
        weights_df.where(weight > 0)
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources_df = stage(
        lookup(stats.sources, positive_weights_df, ["source"], nulls_match=True)
    )
    total_words, eligible_words = sources_df.agg(
        total(size), total(size, weight > 0)
    ).first()

    eligible_df = sources_df.where(weight > 0).withColumn("corpus", lit(0))
    uncapped_aggs = {"lasting_size": (F.sum, size), "lasting_weight": (F.sum, weight)}
    splits_df = with_preceding_aggregates(
        eligible_df, ["corpus"], [desc(size / weight), "source"], **uncapped_aggs
    )
    capped_words = max_repeats * (eligible_words - null_to_zero("lasting_size") - size)
    words_per_weight = F.max(
        (budget * total_words - capped_words)
        / (null_to_zero("lasting_weight") + weight)
    )
    target = least(
        null_to_zero(weight) * (splits_df.agg(words_per_weight).first()[0] or 0.0),
        max_repeats * size,
    )
    return sources_df.select("source", target.alias("target"))


def sample_balanced_mix(
    stats: CorpusStats, targets_df: DataFrame, seed: int = 0, block_size: int = 1_024
) -> DataFrame:
    """Return ``stats.rows`` with ``source_size``, ``target`` and the sampled number of ``copies``.

    Each document gets ``target / source_size`` copies, rounded down or up, so a document that
    dominates its source can make it miss the target. The result is deterministic for the same rows
    and ``seed``, regardless of partitioning. Documents without words are sampled normally, unless
    their entire source has no words. Rows with the same source and ID, including nulls, are sampled
    as one unit. Sources missing from ``targets_df`` get no copies. Empty input gives empty output.
    """
    if block_size < 2 * _CARRYOVER_UNITS:
        raise ValueError(f"blocks must hold at least {2 * _CARRYOVER_UNITS} documents")
    sources_df = stage(
        _with_inclusion_probabilities(stats.sources, targets_df, block_size)
    )
    pending_df = (
        stats.rows.groupBy(_UNIT_KEY)
        .agg(F.sum("size").alias("words"), count("*").alias("documents"))
        .transform(
            lookup,
            sources_df.where("chance > 0"),
            ["source"],
            "inner",
            nulls_match=True,
        )
        .select(*_UNIT_KEY, "words", "documents", "chance", "blocks")
    )

    def balance_bucket(units: pa.Table) -> pa.Table:
        return _balance_blocks(units, seed)

    max_blocks, n_docs = sources_df.agg(
        F.max("blocks"), total("source_documents")
    ).first()
    # Bucket the blocks of small sources together to avoid one UDF call per block.
    bucket = pmod(xxhash64("source", "block"), lit(n_docs // block_size + 1))
    sampled_dfs = []
    max_blocks = max_blocks or 1
    merge_factor = block_size // _CARRYOVER_UNITS
    while max_blocks:
        blocks_df = pending_df.withColumn(
            "block", pmod(xxhash64("doc_id"), F.col("blocks"))
        )
        balanced_df = materialise(
            blocks_df.groupBy(bucket).applyInArrow(balance_bucket, blocks_df.schema)
        )
        sampled_dfs.append(
            balanced_df.where("chance = 1").select(*_UNIT_KEY, lit(1).alias("drawn"))
        )
        undecided_df = balanced_df.where("chance > 0 AND chance < 1")
        pending_df = undecided_df.withColumn(
            "blocks", ceil(F.col("blocks") / merge_factor)
        )
        max_blocks = math.ceil(max_blocks / merge_factor) if max_blocks > 1 else 0

    joined_df = lookup(
        stats.rows, union_by_name(*sampled_dfs), _UNIT_KEY, nulls_match=True
    )
    return lookup(joined_df, sources_df, ["source"], "inner", nulls_match=True).select(
        *stats.rows.columns,
        "source_size",
        "target",
        (F.col("certain") + null_to_zero("drawn")).cast("int").alias("copies"),
    )


def apply_mix(docs_df: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Repeat each row by its ``copies`` from ``sample_balanced_mix``, keeping all columns."""
    copies_df = mix_df.where("copies > 0").select(*_UNIT_KEY, "copies").distinct()
    keyed_df = docs_df.select(
        "doc_id", F.col("source").cast("string"), struct("*").alias("doc")
    )
    keyed_df = lookup(keyed_df, copies_df, _UNIT_KEY, "inner", nulls_match=True)
    return keyed_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc.*"
    )


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = LANDING_UNITS,
) -> np.ndarray:
    """Move all but ``max_undecided`` probabilities to 0 or 1, preserving ``balancing_vars @ probs``.

    Each step projects a perturbation onto the null space of ``balancing_vars`` and follows it until
    another unit is decided. The sign of the step is drawn so that expectations are unchanged. Units
    must be sorted largest first: the leading ones are perturbed, so those left are usually small.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > max_undecided:
        undecided_probs = probs[undecided]
        direction = _find_balanced_direction(
            undecided_probs, balancing_vars[:, undecided]
        )
        forward = _max_step_size(undecided_probs, direction)
        backward = _max_step_size(undecided_probs, -direction)
        step = forward if rng.random() * (forward + backward) < backward else -backward
        updated = undecided_probs + step * direction
        probs[undecided] = np.where(
            abs(updated - 0.5) > 0.5 - _TOLERANCE, updated > 0.5, updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Try every rounding of the undecided probabilities and return the one with least imbalance."""
    undecided = rng.permutation(np.flatnonzero(probs % 1))
    roundings = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    word_error, doc_error = (
        balancing_vars[:, undecided] @ (roundings - probs[undecided]).T
    )
    mean_size = max(balancing_vars[0, undecided].sum(), 1) / max(
        balancing_vars[1, undecided].sum(), 1
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.hypot(word_error, doc_error * mean_size * _COUNT_PRIORITY).argmin()
    ]
    return rounded


def _with_inclusion_probabilities(
    sources_df: DataFrame, targets_df: DataFrame, block_size: int
) -> DataFrame:
    """Add guaranteed copies per document (``certain``) and the probability of one more (``chance``)."""
    target = null_to_zero("target").cast("double")
    sampling_rate = null_to_zero(try_divide(target, "source_size"))
    return lookup(
        sources_df, targets_df.select("source", "target"), ["source"], nulls_match=True
    ).select(
        "source",
        "source_size",
        "source_documents",
        target.alias("target"),
        floor(sampling_rate).alias("certain"),
        (sampling_rate % 1).alias("chance"),
        ceil(F.col("source_documents") / block_size).alias("blocks"),
    )


def _balance_blocks(units: pa.Table, seed: int) -> pa.Table:
    """Run the flight phase on each block, then the landing phase if it is its source's only block."""
    sort_keys = [
        ("source", "ascending"),
        ("block", "ascending"),
        ("words", "descending"),
    ]
    units = units.sort_by([*sort_keys, ("doc_id", "ascending")]).combine_chunks()
    key_cols = [units[name].to_pylist() for name in ("source", "blocks", "block")]
    balancing_vars = np.array(
        [units["words"].to_numpy(), units["documents"].to_numpy()], np.float64
    )
    probs = units["chance"].to_numpy().copy()
    for start, stop in pairwise(
        find_run_offsets(*(np.array(col, object) for col in key_cols))
    ):
        source, n_blocks, block_id = (col[start] for col in key_cols)
        seed_key = repr([seed, source, n_blocks, block_id]).encode()
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(seed_key))
        block_vars = balancing_vars[:, start:stop]
        block_probs = run_flight_phase(
            probs[start:stop], block_vars, rng, _CARRYOVER_UNITS
        )
        if n_blocks == 1:
            block_probs = run_landing_phase(
                run_flight_phase(block_probs, block_vars, rng), block_vars, rng
            )
        probs[start:stop] = block_probs
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )


def _find_balanced_direction(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray:
    """Perturb the leading units and rebalance across the rest, weighted by Bernoulli variance."""
    std = np.sqrt(probs * (1 - probs))
    perturbation = np.zeros(len(probs))
    perturbation[: len(_PERTURBATION)] = _PERTURBATION
    constraints = (balancing_vars * std).T
    return std * (
        perturbation - constraints @ np.linalg.lstsq(constraints, perturbation)[0]
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> float:
    """Return the largest step along ``direction`` that keeps all probabilities within [0, 1]."""
    return 1 / np.maximum(direction / (1 - probs), -direction / probs).max()
