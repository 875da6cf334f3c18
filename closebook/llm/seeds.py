"""Link corpus positions that start with the same word n-gram (a seed), matched by hash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.ragged import (
    offsets_to_parent_indices,
    find_run_offsets,
    to_list_array,
)
from closebook.llm.words import (
    CASE_PRESERVING_TRANSLATION,
    TokenisedTexts,
    bucket_count,
    map_chunks,
    mix64,
    split_words,
    text_bytes,
)

# Sort key for positions: document, text version under that document id, and word offset.
POSITION_COLUMNS = ("doc", "version", "start")

# Parallel arrays: the seed keys, followed by one array per position column.
Seeds = list[np.ndarray]

_CHUNK_BYTES = 4 << 20
_SEED_BUCKET_SCHEMA = "bucket long, key array<long>, doc array<long>, version array<long>, start array<int>"
_LINK_SCHEMA = "doc long, version long, start int, source_doc long, source_version long, source_start int"


def link_seeds(
    texts: DataFrame, seed: int, window: int, at_once: int = 2 << 20
) -> DataFrame:
    """Link each repeated seed of ``seed`` words to one earlier occurrence, its ``source``.

    ``texts`` holds a ``text`` and the position of its first word. Only the minimum-hash seed in
    each ``window`` is selected (winnowing; Schleimer et al., 2003), so identical windows always
    share a seed. Seeds are compared by 64-bit hash and shuffled as one row per chunk and bucket.
    A task links about ``at_once`` seeds at a time and carries forward only each key's earliest
    position, so its memory does not grow with the number of chunks that share a seed.
    """
    bytes_per_bucket = _CHUNK_BYTES * (window - seed + 2) // 2
    buckets = bucket_count(texts.sparkSession, text_bytes(texts), bytes_per_bucket)
    partition_chunk = partial(
        _partition_seeds, seed=seed, window=window, buckets=buckets
    )
    # Sort so that a retried task forms the same chunks and its shuffle output stays consistent.
    sorted_texts = texts.select(*POSITION_COLUMNS, "text").sortWithinPartitions(
        *POSITION_COLUMNS, "text"
    )
    seed_batches = map_chunks(
        sorted_texts, partition_chunk, _SEED_BUCKET_SCHEMA, _CHUNK_BYTES
    )

    def link_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], at_once
        for batch in batches:
            buffer.append(
                [
                    batch[name].flatten().to_numpy()
                    for name in ("key", *POSITION_COLUMNS)
                ]
            )
            remaining_capacity -= len(buffer[-1][0])
            if remaining_capacity <= 0:
                links, earliest = _link_to_earliest(buffer)
                buffer, remaining_capacity = [earliest], at_once
                yield links
        yield _link_to_earliest(buffer)[0]

    # Row order within a bucket decides which source is chosen, so it must be deterministic too.
    by_bucket = seed_batches.repartition("bucket").sortWithinPartitions(
        *seed_batches.columns
    )
    return by_bucket.groupBy("bucket").applyInArrow(link_bucket, _LINK_SCHEMA)


def winnow(
    words: TokenisedTexts, seed: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of the minimum-hash seeds of each window within a text."""
    num_words = len(words.ids)
    seeds_per_window = window - seed + 1
    padded = np.pad(words.hashes()[words.ids], (0, window))
    hashes = padded[: num_words + seeds_per_window].copy()
    for offset in range(1, seed):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + num_words + seeds_per_window]
    min_hashes = hashes[:num_words].copy()
    for offset in range(1, seeds_per_window):
        np.minimum(min_hashes, hashes[offset : offset + num_words], out=min_hashes)
    within_text = (
        np.arange(num_words) + window
        <= words.bounds[1:][offsets_to_parent_indices(words.bounds)]
    )
    is_selected = np.zeros(len(hashes), bool)
    for offset in range(seeds_per_window):
        is_selected[offset : offset + num_words] |= within_text & (
            hashes[offset : offset + num_words] == min_hashes
        )
    return np.flatnonzero(is_selected), mix64(hashes[is_selected])


def _partition_seeds(
    chunk: pa.RecordBatch, seed: int, window: int, buckets: int
) -> list:
    """Hash-partition a chunk's seeds into buckets.

    A seed repeated within the chunk is emitted once under its own key, to match other chunks. Its
    occurrences match each other under a salted key, so a common passage does not skew any bucket.
    """
    words = split_words(chunk["text"], CASE_PRESERVING_TRANSLATION)
    word_indices, keys = winnow(words, seed, window)
    row_indices = words.bounds.searchsorted(word_indices, "right") - 1
    doc, version, start = (
        chunk[name].to_numpy()[row_indices] for name in POSITION_COLUMNS
    )
    start = start + word_indices - words.bounds[row_indices]

    duplicate_indices, first_indices = _find_duplicate_keys(keys)
    salted_keys = keys[duplicate_indices]
    for column in (doc, version, start):
        salted_keys = mix64(salted_keys + column[first_indices].view(np.uint64))
    distinct_indices = np.delete(
        np.arange(len(keys)), duplicate_indices[duplicate_indices != first_indices]
    )
    output_indices = np.append(distinct_indices, duplicate_indices)
    keys = np.append(keys[distinct_indices], salted_keys)
    bucket_ids = (keys % np.uint64(buckets)).astype(np.int64)
    order = bucket_ids.argsort(kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    output_indices = output_indices[order]
    columns = (
        keys[order].view(np.int64),
        doc[output_indices],
        version[output_indices],
        start[output_indices],
    )
    return [
        bucket_ids[order][offsets[:-1]],
        *(to_list_array(column, offsets) for column in columns),
    ]


def _link_to_earliest(batches: list[Seeds]) -> tuple[pa.RecordBatch, Seeds]:
    """Return links from each key's later positions to its earliest, and the deduplicated seeds."""
    keys, *positions = map(np.concatenate, zip(*batches))
    duplicate_indices, _ = _find_duplicate_keys(keys)
    duplicate_indices = duplicate_indices[
        np.lexsort([column[duplicate_indices] for column in reversed(positions)])
    ]
    occurrences, earliest = (
        duplicate_indices[indices]
        for indices in _find_duplicate_keys(keys[duplicate_indices])
    )
    endpoints = {
        "": occurrences[occurrences != earliest],
        "source_": earliest[occurrences != earliest],
    }
    links = {
        prefix + name: column[indices]
        for prefix, indices in endpoints.items()
        for name, column in zip(POSITION_COLUMNS, positions)
    }
    return pa.record_batch(links), [
        np.delete(column, endpoints[""]) for column in (keys, *positions)
    ]


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated keys and, for each, its first occurrence's index."""
    order = keys.argsort()
    offsets = find_run_offsets(keys[order])
    run_lengths = np.diff(offsets)
    is_duplicate = np.repeat(run_lengths > 1, run_lengths)
    return (
        order[is_duplicate],
        np.repeat(np.minimum.reduceat(order, offsets[:-1]), run_lengths)[is_duplicate],
    )
