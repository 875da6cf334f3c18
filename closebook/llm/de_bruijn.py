"""The task-local part of a weighted, word-level de Bruijn graph.

Edges are the maximum-length n-grams, weighted by occurrence count. Each edge runs from its prefix
node (all words but the last) to its suffix node (all words but the first). Shorter n-grams at the
end of a segment are also emitted as edges; adding them to a node's outflow gives its true count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from closebook.llm.words import (
    TokenisedTexts,
    make_translation_table,
    as_bytes,
    mix64,
    split_words,
)

SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

_LETTERS = make_translation_table(f"{SEGMENT_DELIMITERS} \t")
_IS_SEGMENT_DELIMITER = bytes(chr(byte) in SEGMENT_DELIMITERS for byte in range(256))


@dataclass(frozen=True)
class Segments:
    """Texts split at punctuation and line breaks. A *position* indexes the flat token array."""

    words: TokenisedTexts
    left: (
        np.ndarray
    )  # Words remaining in the segment at each position, including that word.
    lang_ids: np.ndarray  # Language at each position, as an index into ``langs``.
    langs: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, langs: pa.Array) -> Segments:
        """Segment and tokenise ``texts``, lowercasing A-Z. ``langs`` must not contain nulls."""
        encoded = as_bytes(texts)
        joined = b"\n".join([*encoded, b""])
        ends = (
            np.flatnonzero(np.frombuffer(joined.translate(_IS_SEGMENT_DELIMITER), bool))
            + 1
        )
        buffers = pa.py_buffer(np.append(0, ends)), pa.py_buffer(joined)
        words = split_words(
            pa.LargeStringArray.from_buffers(len(ends), *buffers), _LETTERS
        )
        first_segments = ends.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in encoded]), "right"
        )
        langs = langs.dictionary_encode()
        lang_ids = np.repeat(
            langs.indices.to_numpy(), np.diff(words.bounds[first_segments])
        )
        remaining = words.bounds[1:][
            offsets_to_parent_indices(words.bounds)
        ] - np.arange(len(words.ids))
        return cls(words, remaining, lang_ids, langs.dictionary)

    def ahead(
        self, values: np.ndarray, positions: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the value ``offset`` words after each position, or 0 past the segment's end."""
        return values.take(positions + offset, mode="clip") * (
            self.left[positions] > offset
        )

    def fingerprints(
        self, hashes: np.ndarray, positions: np.ndarray, length: int
    ) -> np.ndarray:
        """Hash the phrase of up to ``length`` words at each position from per-token ``hashes``."""
        combined = hashes[positions]
        for offset in range(1, length):
            combined = mix64(combined) + self.ahead(hashes, positions, offset)
        return combined

    def phrase_numbers(self, positions: np.ndarray, longest: int) -> list[np.ndarray]:
        """Return phrase ids at ``positions`` for each length from 0, in first-seen order."""
        phrase_ids = [self.lang_ids[positions]]
        word_ids = self.words.ids + 1
        for offset in range(longest):
            packed_keys = (phrase_ids[-1].astype(np.int64) << 32) + self.ahead(
                word_ids, positions, offset
            )
            phrase_ids.append(
                pa.array(packed_keys).dictionary_encode().indices.to_numpy()
            )
        return phrase_ids

    def spell(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join ``lengths`` words from each position with spaces, stopping at the segment's end."""
        lengths = np.minimum(lengths, self.left[positions])
        word_ids = self.words.ids[concat_ranges(positions, lengths)]
        words = self.words.vocabulary.cast(pa.string()).take(word_ids)
        return pc.binary_join(to_list_array(words, lengths_to_offsets(lengths)), " ")


@dataclass(frozen=True)
class Paths:
    """A compacted graph: path ``i`` has ``edges[i]`` equal-weight edges from ``starts[i]``."""

    starts: np.ndarray
    edges: np.ndarray
    weights: np.ndarray

    @classmethod
    def compact(cls, segments: Segments, longest: int, owners: np.ndarray) -> Paths:
        """Aggregate the edges, and chain those that share a unary node and a bucket in ``owners``.

        A node is unary if all of its flow enters through one edge and leaves through one edge.
        Those two edges always co-occur, so a path can be read from the text starting at the first
        occurrence of its first edge.
        """
        *_, node_ids, edge_ids = segments.phrase_numbers(
            np.arange(len(segments.left)), longest
        )
        weights = np.bincount(edge_ids)[edge_ids]
        flows = np.bincount(node_ids)[node_ids]
        is_unary = (
            (weights[:-1] == flows[1:])
            & (flows[1:] == weights[1:])
            & (segments.left[:-1] > 1)
        )
        extends_path = np.append(False, is_unary & (owners[:-1] == owners[1:]))
        first_indices = _first_occurrences(edge_ids)
        heads = np.flatnonzero(~extends_path[first_indices])
        return cls(
            first_indices[heads],
            np.diff(heads, append=len(first_indices)),
            weights[first_indices[heads]],
        )

    def counts(
        self, segments: Segments, longest: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, positions, counts)`` for the distinct phrases, from ``longest`` to 0.

        A phrase's count is its node's outflow plus the number of segments that end with it. The
        weighted nodes then become the edges of the graph for the next shorter length. All flow in a
        language leaves its empty phrase, whose count is therefore the total word count.
        """
        positions = concat_ranges(self.starts, self.edges)
        weights = np.repeat(self.weights, self.edges)
        phrase_ids = segments.phrase_numbers(positions, longest)
        lengths = np.minimum(segments.left[positions], longest)
        outflow = 0
        for length in reversed(range(longest + 1)):
            counts = outflow + np.bincount(
                phrase_ids[length], weights * (lengths == length)
            )
            first_indices = _first_occurrences(phrase_ids[length])
            outflow = np.bincount(phrase_ids[max(length - 1, 0)][first_indices], counts)
            yield length, positions[first_indices], counts.astype(np.int64)


def _first_occurrences(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))
