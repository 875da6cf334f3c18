"""Ragged arrays as flat values and offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all of the equal-length arrays are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list in double precision. An empty list sums to 0."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def distinct_per_list(
    parent_indices: np.ndarray, values: np.ndarray, num_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's sorted, distinct values and their offsets. Values must be below 2**32."""
    packed_pairs = np.sort((parent_indices << 32) + values)
    parent_indices, values = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32
    )
    return values, parent_indices.searchsorted(np.arange(num_lists + 1))


def iter_batch_ranges(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[int, int]]:
    """Split the lists into batches, returned as ``(start, stop)`` index ranges.

    Excluding its last list, each batch holds fewer than ``batch_size`` values.
    """
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    return pairwise([*batch_starts.tolist(), len(offsets) - 1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
