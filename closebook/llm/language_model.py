"""Train the attention network on a full corpus and use it to score texts.

The model is class-based: P(subword | context) = P(class | context) * P(subword | class). The
network predicts the first factor, and the second is estimated from counts. Training runs one epoch,
split into a few rounds. In each round, tasks train locally and Spark averages their weight updates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from closebook.llm.attention import Network, Trainer, Windows, build_sliding_windows
from closebook.llm.ragged import sum_per_list
from closebook.llm.subword_classes import build_class_tree, bin_by_spelling
from closebook.llm.subwords import SubwordVocabulary
from closebook.llm.words import iter_chunks

_BATCH_WINDOWS = 256
_CHUNK_BYTES = 512 << 10
_SMOOTHING = 0.1
# Maximum rows and columns of the bigram count matrix, regardless of corpus size.
_FOLLOWER_RUNS, _CONTEXT_RUNS = 8_192, 256


@dataclass(frozen=True)
class LanguageModel:
    """A network, its ``context`` length, and each subword's class and log2 in-class probability."""

    subwords: SubwordVocabulary
    network: Network
    context: int
    class_of: np.ndarray
    log2_shares: np.ndarray


def train_language_model(
    encoded_df: DataFrame,
    vocab: SubwordVocabulary,
    embedding_dim: int = 12,
    context_length: int = 16,
    branching_factor: int = 16,
    learning_rate: float = 0.2,
    round_boundaries: Sequence[float] = (0.02, 0.2, 1.0),
    seed: int = 0,
) -> LanguageModel:
    """Train on every row of a materialised ``with_subwords`` result, including duplicates.

    The network predicts up to ``branching_factor`` groups of ``branching_factor`` classes each.
    ``round_boundaries`` are the cumulative fractions of texts at which updates are averaged. Early
    rounds are short so that tasks share an embedding space before training independently for long.
    The weights depend slightly on the partitioning. Empty input gives a nearly uniform model.
    """
    counts = _count(encoded_df, vocab, lambda ids: ids, vocab.end_id + 1) + _SMOOTHING
    class_ids = _learn_classes(encoded_df, vocab, counts, branching_factor)
    class_totals = np.bincount(class_ids, counts)
    group_sizes = np.bincount(
        np.flatnonzero(class_totals) // branching_factor, minlength=branching_factor
    )
    network = Network.initial(
        len(counts), tuple(group_sizes.tolist()), embedding_dim, seed
    )
    model = LanguageModel(
        vocab,
        network,
        context_length,
        class_ids,
        np.log2(counts / class_totals[class_ids]),
    )

    hash_fraction = pmod(xxhash64("subwords"), lit(1 << 20)) / (1 << 20)
    for start, stop in pairwise([0.0, *round_boundaries]):
        round_df = encoded_df.where(
            (hash_fraction >= start) & (hash_fraction < stop)
        ).select("subwords")
        model = replace(
            model, network=_run_training_round(round_df, model, learning_rate)
        )
    return model


def score_subwords(
    encoded_df: DataFrame, model: LanguageModel, overlap: int = 4
) -> DataFrame:
    """Replace ``subwords`` with ``n_subwords`` and ``model_log10``, the text's log10 probability.

    Each subword and the end token are scored once, with at least ``overlap`` tokens of context where
    available. Rows are scored independently. For null or blank text, only the end token is scored.
    """
    if not 0 <= overlap < model.context:
        raise ValueError("windows must overlap by less than the context")

    @arrow_udf("double")
    def log10_probability(packed: pa.Array) -> pa.Array:
        log2_probs = [
            _log2_probabilities(model, overlap, chunk)
            for chunk in iter_chunks(packed, _CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(log2_probs) * math.log10(2))

    lengths = octet_length("subwords") / model.subwords.id_type.itemsize
    score_cols = {
        "n_subwords": lengths.cast("long"),
        "model_log10": log10_probability("subwords"),
    }
    return encoded_df.withColumns(score_cols).drop("subwords")


def _learn_classes(
    encoded_df: DataFrame,
    vocab: SubwordVocabulary,
    counts: np.ndarray,
    branching_factor: int,
) -> np.ndarray:
    """Cluster subwords into classes by the tokens that precede them across the corpus."""
    target_bins = bin_by_spelling(vocab, counts, _FOLLOWER_RUNS)
    context_bins = bin_by_spelling(vocab, counts, _CONTEXT_RUNS)
    n_rows = int(target_bins.max()) + 1
    n_cols = int(context_bins.max()) + 1

    def to_bigram_bins(ids: np.ndarray) -> np.ndarray:
        return target_bins.take(ids) * n_cols + context_bins.take(np.roll(ids, 1))

    bigram_counts = _count(encoded_df, vocab, to_bigram_bins, n_rows * n_cols).reshape(
        n_rows, n_cols
    )
    return build_class_tree(bigram_counts, branching_factor)[target_bins]


def _count(
    encoded_df: DataFrame, vocab: SubwordVocabulary, bin_fn: Callable, n_bins: int
) -> np.ndarray:
    """Count tokens per bin across the corpus. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for chunk in _iter_packed_chunks(batches):
            counts += np.bincount(bin_fn(vocab.unpack(chunk)[0]), minlength=n_bins)
        yield pa.record_batch(
            {"bin": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = encoded_df.select("subwords").mapInArrow(
        count_partition, "bin long, count long"
    )
    bin_ids, totals = totals.groupBy("bin").sum("count").toArrow().columns
    return np.bincount(bin_ids.to_numpy(), totals.to_numpy(), n_bins)


def _run_training_round(
    round_df: DataFrame, model: LanguageModel, learning_rate: float
) -> Network:
    """Update each weight row by the token-weighted mean delta of the tasks that changed it."""
    n_cols = model.network.weights.shape[1]
    delta_cols = [f"change_{i}" for i in range(n_cols)]
    schema = ", ".join(
        ["row long", "tokens long", *(f"{name} float" for name in delta_cols)]
    )
    mean_deltas_df = (
        round_df.mapInArrow(
            partial(_train_partition, model, learning_rate, delta_cols), schema
        )
        .groupBy("row")
        .agg(
            *(F.sum(col(name) * col("tokens")) / F.sum("tokens") for name in delta_cols)
        )
    )
    rows, *deltas = (column.to_numpy() for column in mean_deltas_df.toArrow().columns)
    weights = model.network.weights.copy()
    weights[rows] += np.stack(deltas, axis=1)
    return replace(model.network, weights=weights)


def _train_partition(
    model: LanguageModel,
    rate: float,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(model.network, rate)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for chunk in _iter_packed_chunks(batches):
        ids, offsets = model.subwords.unpack(chunk)
        starts, mask = build_sliding_windows(offsets, model.context, model.context)
        order = rng.permutation(len(starts))
        for batch in _iter_batches(
            model, ids, Windows(starts[order], mask.take(order, axis=0))
        ):
            trainer.step(*batch)
        n_tokens += len(ids)
    delta = trainer.network.weights - model.network.weights
    updated_rows = np.flatnonzero(delta.any(axis=1))
    columns = [
        updated_rows,
        np.full(len(updated_rows), n_tokens),
        *delta[updated_rows].T,
    ]
    yield pa.record_batch(columns, ["row", "tokens", *names])


def _log2_probabilities(
    model: LanguageModel, overlap: int, packed: pa.Array
) -> np.ndarray:
    ids, offsets = model.subwords.unpack(packed)
    batches = _iter_batches(
        model,
        ids,
        build_sliding_windows(offsets, model.context, model.context - overlap),
    )
    class_log2_probs = [model.network.log2_probabilities(*batch) for batch in batches]
    return sum_per_list(
        np.concatenate(class_log2_probs) + model.log2_shares.take(ids), offsets
    )


def _iter_batches(
    model: LanguageModel, ids: np.ndarray, windows: Windows
) -> Iterator[tuple]:
    """Yield (inputs, target classes, mask) batches. The end token also acts as the start token."""
    padded = np.pad(ids, (1, model.context), constant_values=model.subwords.end_id)
    inputs = sliding_window_view(padded, model.context)
    targets = sliding_window_view(model.class_of.take(padded[1:]), model.context)
    for offset in range(0, len(windows.starts), _BATCH_WINDOWS):
        starts, mask = (array[offset : offset + _BATCH_WINDOWS] for array in windows)
        yield inputs[starts], targets[starts], mask


def _iter_packed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        chunk
        for batch in batches
        for chunk in iter_chunks(batch["subwords"], _CHUNK_BYTES)
    )
