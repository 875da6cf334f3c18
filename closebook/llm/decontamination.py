"""Detect benchmark contamination in a corpus, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes each shard's words once.
Benchmark windows are matched against the index by backward search, one block at a time. Their
occurrences are then located, and overlapping ones are merged into spans to remove.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    nvl,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from closebook.llm.fm_index import NO_SYMBOL, FmIndex
from closebook.llm.ragged import (
    lengths_to_offsets,
    distinct_per_list,
    from_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from closebook.llm.words import (
    make_translation_table,
    ascii_except,
    split_words,
    sanitize_text,
    with_text_columns,
)
from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name
from closebook.session import stage

_SEPARATORS = ascii_except(string.ascii_letters + string.digits)
_LETTERS = make_translation_table(_SEPARATORS)
_WORD = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_MATCH_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
_BLOCK_SCHEMA = "vocabulary array<string>, words array<int>, lengths array<long>, item_ids array<string>"

# Shard symbols: document terminator, first word id, and an out-of-vocabulary id above all others.
_DOCUMENT_END = 1
_FIRST_WORD = 2
_ABSENT = np.iinfo(np.int32).max


class _Shard:
    """A word-level FM-index over a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, _LETTERS)
        self.vocabulary = words.vocabulary.cast(pa.string())
        self.lengths = np.diff(words.bounds)
        self.index = FmIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
        )

    def find(self, windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each match's text index, start and stop, and the distinct (text, item) pairs."""
        windows, inverse = np.unique(windows, axis=0, return_inverse=True)
        window_ids, positions = self.index.find(windows)
        text_starts = lengths_to_offsets(self.lengths + 1)
        n_texts = len(self.lengths)
        text_indices = text_starts.searchsorted(positions, side="right") - 1
        starts = positions - text_starts[text_indices]
        occurrences = np.array(
            [
                text_indices,
                starts,
                starts + (windows != NO_SYMBOL).sum(axis=1)[window_ids],
            ]
        )

        window_ids, offsets = distinct_per_list(text_indices, window_ids, n_texts)
        counts = np.bincount(inverse)
        items = items[inverse.argsort()][
            concat_ranges(lengths_to_offsets(counts)[window_ids], counts[window_ids])
        ]
        items, offsets = distinct_per_list(
            np.repeat(offsets_to_parent_indices(offsets), counts[window_ids]),
            items,
            n_texts,
        )
        return occurrences, offsets_to_parent_indices(offsets), items


@dataclass(frozen=True)
class _Block:
    """A batch of benchmark items, with ``words`` encoded as indices into its own ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, row: pa.Table) -> _Block:
        """Deserialise a block from a row produced by ``_encode_block``."""
        words, lengths = (
            from_list_array(row[name])[0] for name in ("words", "lengths")
        )
        return cls(
            row["vocabulary"][0].values, words, lengths, row["item_ids"][0].values
        )

    def windows(self, shard: _Shard, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate windows as rows of shard symbols, and the item index of each.

        If the words are split into half-window chunks, every window contains a complete chunk. So
        only windows around chunks found in the shard need to be searched, plus any items shorter
        than a window.
        """
        vocab_symbols = pc.add(
            pc.index_in(self.vocabulary, shard.vocabulary), _FIRST_WORD
        )
        symbols = (
            vocab_symbols.fill_null(_ABSENT).to_numpy().astype(np.int32)[self.words]
        )
        all_windows = sliding_window_view(np.pad(symbols, (0, window)), window)

        half = (window + 1) // 2
        offsets = lengths_to_offsets(self.lengths)
        seed_starts = half * shard.index.occurring(
            all_windows[: len(self.words) : half, :half]
        )
        starts = np.maximum(seed_starts[:, None] - np.arange(half), 0).ravel()
        starts = starts[
            starts + window <= offsets[offsets.searchsorted(starts, "right")]
        ]
        starts = np.append(
            starts, offsets[:-1][(self.lengths > 0) & (self.lengths < window)]
        )
        item_indices = offsets.searchsorted(starts, "right") - 1
        within_item = np.arange(window) < self.lengths[item_indices, None]
        return np.where(within_item, all_windows[starts], NO_SYMBOL), item_indices


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Annotate each full text with its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all of a shorter item. Added columns:

    - ``n_words`` and ``n_hit``: the word count, and the number of words in any matching window
    - ``spans``: the matched words as sorted, merged ``[start, stop)`` ranges
    - ``item_ids``: the distinct ids of the matching items, sorted as strings
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of ``n_words``

    Rows are evaluated independently, and a very long text gets its own shard. Empty input returns
    an empty result. A null document or item text has zero words. An item with a null id still
    matches but is omitted from ``item_ids``.

    A benchmark of up to ``broadcast_bytes`` takes one pass, which neither shuffles nor materialises
    the corpus. Each additional part of that size takes another pass that stages only its matches.
    Larger shards speed up large benchmarks. The byte size settings never affect the results.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    block_id = pmod(
        xxhash64("item_id", "text"), lit(math.ceil(total_bytes / block_bytes))
    )
    items, n_passes = items.withColumn("block", block_id), math.ceil(
        total_bytes / broadcast_bytes
    )

    def search(df: DataFrame, pass_index: int) -> DataFrame:
        blocks = items.where(col("block") % n_passes == pass_index).groupBy("block")
        encoded = blocks.applyInArrow(_encode_block, _BLOCK_SCHEMA).toArrow()
        search_shard = partial(
            _search_shard, docs.sparkSession.sparkContext.broadcast(encoded), window
        )
        return with_text_columns(df, search_shard, _MATCH_SCHEMA, shard_bytes)

    texts = docs.select(_text_digest().alias("digest"), "text")
    extra_matches = [
        stage(
            search(texts, pass_index).where(size("spans") > 0).drop("text", "n_words")
        )
        for pass_index in range(1, n_passes)
    ]
    docs = (
        _merge_additional_matches(search(docs, 0), union_by_name(*extra_matches))
        if extra_matches
        else search(docs, 0)
    )

    n_hit = _count_covered_words(col("spans"))
    return docs.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
        }
    )


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` added by ``find_contamination`` from each ``text``, preserving nulls."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_text_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", remove_spans_udf(sanitize_text(), "spans"))


def _encode_block(items: pa.Table) -> pa.Table:
    words = split_words(items["text"].combine_chunks(), _LETTERS)
    columns = {
        "vocabulary": words.vocabulary.cast(pa.string()),
        "words": words.ids,
        "lengths": np.diff(words.bounds),
        "item_ids": items["item_id"].combine_chunks(),
    }
    return pa.table(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def _search_shard(blocks: Broadcast[pa.Table], window: int, texts: pa.Array) -> tuple:
    """Index and search one shard, returning each text's word count, merged spans and item ids."""
    shard, encoded = _Shard(texts), blocks.value
    spans = [np.empty((3, 0), int)]
    matched_texts = [np.empty(0, int)]
    matched_ids = [pa.array([], pa.string())]
    for block_index in range(len(encoded)):
        block = _Block.of(encoded.slice(block_index, 1))
        occurrences, text_indices, item_indices = shard.find(
            *block.windows(shard, window)
        )
        spans.append(occurrences)
        matched_texts.append(text_indices)
        matched_ids.append(block.item_ids.take(item_indices))

    matched_texts = np.concatenate(matched_texts)
    offsets = lengths_to_offsets(np.bincount(matched_texts, minlength=len(texts)))
    item_ids = to_list_array(
        pa.concat_arrays(matched_ids).take(matched_texts.argsort()), offsets
    )
    return shard.lengths, _merge_spans(*np.hstack(spans), len(texts)), item_ids


def _merge_additional_matches(docs: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge in the spans and item ids staged by other passes, joining on the text ``digest``."""
    array_cols = ("spans", "item_ids")
    merged = struct(*(flatten(collect_set(name)).alias(name) for name in array_cols))
    # Reuse output column names for the join key and matches to avoid colliding with input columns.
    extra_matches = (
        extra_matches.groupBy("digest").agg(merged).toDF("n_hit", "contaminated")
    )
    docs = lookup(
        docs.withColumn("n_hit", _text_digest()).drop("contaminated"),
        extra_matches,
        ["n_hit"],
    )
    combined = {
        name: concat(name, nvl(col("contaminated")[name], array()))
        for name in array_cols
    }
    return docs.withColumns(combined).withColumn(
        "spans", arrow_udf(_merge_span_lists, _SPANS_TYPE)("spans")
    )


def _text_digest() -> Column:
    return sha2(sanitize_text(), 256)


def _merge_spans(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray, texts: int
) -> pa.Array:
    """Merge overlapping and adjacent spans into one sorted list per text."""
    starts = np.sort((owners << 32) + starts)
    stops = np.sort((owners << 32) + stops)
    gaps = starts[1:] > stops[:-1]
    owners, starts = np.divmod(np.append(starts[:1], starts[1:][gaps]), 1 << 32)
    stops = np.append(stops[:-1][gaps], stops[-1:]) % (1 << 32)
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return to_list_array(spans, owners.searchsorted(np.arange(texts + 1)))


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    return _merge_spans(
        pc.list_parent_indices(spans).to_numpy(), starts, stops, len(spans)
    )


def _count_covered_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _remove_text_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    keep_starts = [0, *(word_offsets[span["stop"] - 1][1] for span in spans)]
    keep_stops = [*(word_offsets[span["start"]][0] for span in spans), len(text)]
    return "".join(text[start:stop] for start, stop in zip(keep_starts, keep_stops))
