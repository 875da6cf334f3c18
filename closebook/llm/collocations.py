"""Collocation extraction from exact n-gram counts in a weighted de Bruijn graph.

Each task builds the graph of its own texts, compacts the unary paths and partitions them into
buckets. Each bucket merges its paths and derives the counts of all shorter phrases from the flow
through the nodes, so the corpus is shuffled once instead of once per phrase length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from closebook.llm.de_bruijn import Paths, Segments
from closebook.llm.ragged import from_list_array, find_run_offsets, to_list_array
from closebook.llm.words import bucket_count, map_chunks, text_bytes
from closebook.operators.joins import lookup
from closebook.operators.picks import first_per_key, top_per_key
from closebook.session import stage

UNDETERMINED = "und"

# Bytes of input text per task-local graph, and per bucket.
_GRAPH_BYTES = 2 << 20
# Sample size for hot key detection: 4 kB per full bucket, plus a fixed amount for small corpora.
_SAMPLE_SHARE = (4 << 10) / _GRAPH_BYTES
_EXTRA_SAMPLE_BYTES = 256 << 10
# A word or bigram is a hot key if it exceeds both the bucket fraction and the corpus fraction.
_HOT_KEY_BUCKET_FRACTION = 1 / 4
_HOT_KEY_CORPUS_FRACTION = 1e-6

_BUCKET_PATHS_SCHEMA = (
    "bucket long, lang string, paths string, edges array<int>, weights array<int>"
)


@dataclass(frozen=True)
class EdgePartitioner:
    """Assigns edges to buckets. The assignment balances load and does not affect the counts.

    An edge is keyed by the smaller hash of its first two words, so adjacent edges on a path are
    often co-located and one bucket sees every occurrence of a phrase. Hot words (``crowded``) are
    skipped; if both words are hot, the bigram is the key. Edges with a hot bigram are spread over
    negative bucket ids to avoid skew.
    """

    buckets: int
    crowded: np.ndarray

    def owners(self, segments: Segments, longest: int) -> np.ndarray:
        """Return the bucket id of the edge at each token position."""
        positions = np.arange(len(segments.left))
        vocab_hashes = segments.words.hashes()
        hashes = vocab_hashes[segments.words.ids]
        priorities = (~vocab_hashes * ~self._is_crowded(vocab_hashes))[
            segments.words.ids
        ]
        keys = np.maximum(priorities, segments.ahead(priorities, positions, 1))
        fallback_positions = positions[keys == 0]
        keys[fallback_positions] = segments.fingerprints(hashes, fallback_positions, 2)
        hot_positions = fallback_positions[self._is_crowded(keys[fallback_positions])]
        keys[hot_positions] = segments.fingerprints(hashes, hot_positions, longest)
        bucket_ids = (keys % np.uint64(self.buckets)).astype(np.int64)
        bucket_ids[hot_positions] -= self.buckets
        return bucket_ids

    def _is_crowded(self, keys: np.ndarray) -> np.ndarray:
        return self.crowded.searchsorted(keys, "right") > self.crowded.searchsorted(
            keys
        )


def fit_partitioner(texts: DataFrame) -> EdgePartitioner:
    """Build a partitioner from the hot words and bigrams in a sample, at most a million of each."""
    total_bytes = text_bytes(texts)
    n_buckets = bucket_count(texts.sparkSession, total_bytes, _GRAPH_BYTES)
    sample = texts.sample(
        min(1.0, _SAMPLE_SHARE + _EXTRA_SAMPLE_BYTES / (total_bytes + 1)), seed=0
    )
    partial_counts = map_chunks(
        sample, _count_words_and_bigrams, "key long, count long", _GRAPH_BYTES
    )
    counts = stage(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    n_tokens = (counts.agg(F.sum("count")).first()[0] or 0) / 2
    hot_fraction = max(_HOT_KEY_BUCKET_FRACTION / n_buckets, _HOT_KEY_CORPUS_FRACTION)
    hot_keys = (
        counts.where(col("count") > n_tokens * hot_fraction).select("key").toArrow()
    )
    return EdgePartitioner(
        n_buckets, np.sort(hot_keys["key"].to_numpy().view(np.uint64))
    )


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30) -> DataFrame:
    """Return the exact ``count`` per ``lang`` of each ``phrase`` seen at least ``min_count`` times.

    ``length`` is in words and may be 1 or 0; the empty phrase holds the total word count. A-Z are
    lowercased, and phrases never span punctuation or line breaks. A null language becomes ``und``.
    Null and blank texts are ignored, long texts are not truncated, and rows are not deduplicated.
    Empty input returns an empty result.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("a phrase has two words or more, and occurs at least once")
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select("text", make_valid_utf8(lang).alias("lang"))
    partition_chunk = partial(
        _partition_paths, dealer=fit_partitioner(texts), longest=longest
    )

    def count_bucket(bucket_paths: pa.Table) -> pa.Table:
        return _count_bucket_phrases(bucket_paths, longest, min_count)

    return (
        map_chunks(texts, partition_chunk, _BUCKET_PATHS_SCHEMA, _GRAPH_BYTES)
        .groupBy("bucket")
        .applyInArrow(
            count_bucket, "lang string, phrase string, length long, count long"
        )
        .groupBy("lang", "phrase", "length")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score each phrase in materialised :func:`count_phrases` output by its weakest split.

    ``score`` is the Dice coefficient of the split's ``left`` and ``right`` parts, in millionths and
    rounded down; ties go to the first split. A phrase is dropped if a longer phrase containing it
    accounts for at least ``nested_percent`` of its occurrences. ``words`` is the total word count
    of its language.
    """
    length = col("length")
    key_cols = ["lang", "phrase"]
    phrases = counts.where(length > 1)
    splits = phrases.withColumn("cut", explode(sequence(lit(1), length - 1)))
    for side, index_expr in {"left": "cut", "right": "cut - length"}.items():
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", "part", side
        )
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', int({index_expr}))")
        )
        splits = lookup(splits, part_counts, ["lang", "part"])
    dice = call_function(
        "div",
        _to_decimal("count") * 2_000_000,
        _to_decimal("left") + _to_decimal("right"),
    )
    scored = first_per_key(
        splits.drop("part").withColumn("score", dice), key_cols, ["score", "cut"]
    )

    subphrases = phrases.select("lang", explode(_subphrases()).alias("phrase"), "count")
    parent_counts = subphrases.groupBy(*key_cols).agg(F.max("count").alias("around"))
    is_nested = _to_decimal("around") * 100 >= _to_decimal("count") * nested_percent
    non_nested = (
        lookup(scored, parent_counts, key_cols)
        .where(~is_nested.eqNullSafe(True))
        .drop("around")
    )
    lang_totals = counts.where(length == 0).select("lang", col("count").alias("words"))
    return lookup(non_nested, lang_totals, ["lang"])


def top_collocations(
    docs: DataFrame, top_k: int = 2000, longest: int = 4, min_count: int = 30
) -> DataFrame:
    """Return the ``top_k`` highest-scoring phrases per language with their 1-based ``rank``.

    Ties are broken by count, then by the phrase's byte order. Edge cases are handled as in
    :func:`count_phrases`. Phrases are first ranked within hash buckets of each language, so no
    single task has to rank a whole language.
    """
    scored = score_phrases(stage(count_phrases(docs, longest, min_count)))
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_by = [desc("score"), desc("count"), "phrase"]
    salted = scored.withColumn("slice", pmod(xxhash64("phrase"), lit(n_salts)))
    candidates = top_per_key(salted, ["lang", "slice"], order_by, top_k, "rank").drop(
        "slice"
    )
    return top_per_key(candidates, ["lang"], order_by, top_k, "rank")


def _count_words_and_bigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    segments = Segments.of(chunk["text"], chunk["lang"])
    word_hashes = segments.words.hashes()[segments.words.ids]
    bigram_hashes = segments.fingerprints(word_hashes, np.arange(len(word_hashes)), 2)
    return np.unique(
        np.append(word_hashes, bigram_hashes).view(np.int64), return_counts=True
    )


def _partition_paths(
    chunk: pa.RecordBatch, dealer: EdgePartitioner, longest: int
) -> list:
    """Serialise a chunk's compacted graph as one row per bucket and language, one path per line."""
    segments = Segments.of(chunk["text"], chunk["lang"])
    bucket_ids = dealer.owners(segments, longest)
    paths = Paths.compact(segments, longest, bucket_ids)
    group_keys = (bucket_ids * len(segments.langs) + segments.lang_ids)[paths.starts]
    order = group_keys.argsort()
    starts = paths.starts[order]
    edge_counts = paths.edges[order]
    offsets = find_run_offsets(group_keys[order])
    lines = segments.spell(starts, edge_counts + longest - 1)
    return [
        bucket_ids[starts[offsets[:-1]]],
        segments.langs.take(segments.lang_ids[starts[offsets[:-1]]]),
        pc.binary_join(to_list_array(lines, offsets), "\n"),
        to_list_array(edge_counts, offsets),
        to_list_array(paths.weights[order], offsets),
    ]


def _count_bucket_phrases(
    bucket_paths: pa.Table, longest: int, min_count: int
) -> pa.Table:
    """Count a bucket's phrases, pruning rare ones unless other buckets may also count them."""
    segments = Segments.of(
        bucket_paths["paths"].combine_chunks(), bucket_paths["lang"].combine_chunks()
    )
    edge_counts, weights = (
        from_list_array(bucket_paths[name])[0] for name in ("edges", "weights")
    )
    paths = Paths(segments.words.bounds[:-1], edge_counts, weights)
    min_complete_length = longest if bucket_paths["bucket"][0].as_py() < 0 else 2
    tables = []
    for length, positions, counts in paths.counts(segments, longest):
        keep_mask = counts >= (min_count if length >= min_complete_length else 1)
        positions = positions[keep_mask]
        lengths = np.full(keep_mask.sum(), length)
        langs = segments.langs.take(segments.lang_ids[positions])
        phrases = segments.spell(positions, lengths)
        columns = {
            "lang": langs,
            "phrase": phrases,
            "length": lengths,
            "count": counts[keep_mask],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _subphrases() -> Column:
    """Return the two subphrases formed by dropping a phrase's last word or its first word.

    Shorter subphrases are not needed: each is contained in one of these two, which occurs at least
    as often as the full phrase.
    """
    template = "substring_index(phrase, ' ', int({}))"
    return array(
        expr(template.format("length - 1")), expr(template.format("1 - length"))
    )


def _to_decimal(column: str) -> Column:
    return col(column).cast("decimal(19,0)")
