"""Compare the model, mixing and sharding jobs with row-by-row reference implementations."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from copy import deepcopy
from fractions import Fraction
from itertools import cycle, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from closebook.llm import abuse_grammar, quality, queries
from closebook.llm.abuse_grammar import ENGLISH_CUES, INSULT_WEIGHT, WORD, Symbol
from closebook.llm.language import train_language_dictionaries
from closebook.llm.sharding import assign_shards, hilbert_index, write_shards
from closebook.llm.words import mix64
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    index_by_id,
    create_df,
    table,
    write_tables,
)

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def reference_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def sample(small_dir):
    """Return the document and label rows of the small sample dataset."""
    arrow_tables = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    return [
        [tuple(row.values()) for row in arrow_table.to_pylist()]
        for arrow_table in arrow_tables
    ]


@pytest.mark.parametrize(
    ("query", "folds", "held_out"),
    [
        (queries.language_id, 4, 2),
        (queries.quality_scores, 3, 1),
        (queries.toxicity_scores, 4, 2),
    ],
)
def test_held_out_labels_do_not_affect_results(
    spark, small_dir, sample, tmp_path, query, folds, held_out
):
    docs, labels = sample
    is_held_out = {row[0]: reference_fold(row[0], folds) == held_out for row in docs}
    docs = [
        (doc_id, text, "xx" if is_held_out[doc_id] else lang, "other")
        for doc_id, text, lang, *_ in docs
    ]
    labels = [
        (doc_id, *(label ^ is_held_out[doc_id] for label in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    modified_tables = {
        "documents": table(docs, DOCUMENT_SCHEMA),
        "labels": table(labels, LABEL_SCHEMA),
    }

    actual = index_by_id(query(spark, small_dir))
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == is_held_out
    assert index_by_id(query(spark, write_tables(modified_tables, tmp_path))) == actual


def test_language_id_matches_reference_compression(spark, small_dir, sample):
    train_df = create_df(
        spark, [row for row in sample[0] if reference_fold(row[0], 4) != 2]
    )
    contents = train_language_dictionaries(train_df).contents

    def get_compressed_size(content: bytes, text: bytes) -> int:
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=2048,
            dict_size=len(content),
            min_match=4,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        chunks = (
            bytes(64) + text[start : start + 2048]
            for start in range(0, len(text), 2048)
        )
        overhead = len(compressor.compress(bytes(64)))
        return sum(
            max(len(compressor.compress(chunk)) - overhead, 1) for chunk in chunks
        )

    actual = index_by_id(queries.language_id(spark, small_dir))
    for doc_id, text, *_ in sample[0]:
        normalized = " ".join(
            ["", *re.findall(r"[a-z\x80-\U0010FFFF]+", text.lower()), ""]
        ).encode()
        sizes = {
            lang: get_compressed_size(content, normalized)
            for lang, content in contents.items()
        }
        margin = (
            1
            - min(sizes.values())
            / sorted([*sizes.values(), get_compressed_size(b"", normalized)])[1]
        )
        has_letter = any(map(str.isalpha, text))
        expected = (min(sizes, key=sizes.get), margin) if has_letter else ("und", 0)
        assert (actual[doc_id].lang_pred, actual[doc_id].score) == pytest.approx(
            expected
        )


def reference_embedding_indices(text: str, buckets: int) -> list[int]:
    def to_bucket(hash_value: int) -> int:
        return (hash_value % 2**64 >> 32) * buckets >> 32

    indices, words = [], text.encode().split()
    hashes = [xxhash.xxh3_64_intdigest(word) for word in words]
    for prev_hash, word_hash in pairwise([0, *hashes]):
        bigram_hash = mix64(
            np.array([(prev_hash * GOLDEN_RATIO_64 + word_hash) % 2**64], np.uint64)
        ).item()
        indices += [
            to_bucket(word_hash),
            0 if prev_hash == word_hash else to_bucket(bigram_hash),
        ]
    for padded in (f" {word.decode()} " for word in words):
        for ngram in (
            padded[start : start + n]
            for n in (2, 3, 4)
            for start in range(len(padded) - n + 1)
        ):
            indices.append(
                to_bucket(
                    sum(
                        ord(c) * GOLDEN_RATIO_64**power
                        for power, c in enumerate(ngram[::-1], 1)
                    )
                )
            )
    return indices


def test_quality_scores_match_reference_forward_pass(spark, small_dir, sample):
    docs, labels = sample
    train_labels_df = create_df(
        spark, [row for row in labels if reference_fold(row[0], 3) != 1], LABEL_SCHEMA
    )
    model = quality.train_quality_model(create_df(spark, docs), train_labels_df)
    actual = index_by_id(queries.quality_scores(spark, small_dir))
    for doc_id, text, *_ in docs:
        mean_embedding = model.embeddings[
            reference_embedding_indices(text, len(model.embeddings))
        ].mean(0, np.float64)
        bad_logit, good_logit = mean_embedding @ model.output + model.bias
        assert actual[doc_id].score == pytest.approx(
            1 / (1 + math.exp(bad_logit - good_logit)), abs=1e-4
        )


def test_quality_gradient_step_matches_finite_differences():
    rng = np.random.default_rng(0)
    indices = np.array([1, 3])
    feature_weights = np.array([0.25, 0.75])
    model = quality.QualityModel(
        *(rng.normal(size=shape) for shape in [(4, 3), (3, 2), 2])
    )

    def compute_loss() -> float:
        logits = feature_weights @ model.embeddings[indices] @ model.output + model.bias
        return np.logaddexp(*logits) - logits[1]

    updated_model = deepcopy(model)
    quality._apply_gradient_step(
        updated_model, indices, feature_weights, label=1, rate=1.0
    )
    for name, rate in {
        "embeddings": 1 / (feature_weights @ feature_weights),
        "output": 1,
        "bias": 1,
    }.items():
        weights = getattr(model, name)
        base_loss = compute_loss()
        for index, original in list(np.ndenumerate(weights)):
            weights[index] += 1e-7
            gradient, weights[index] = (compute_loss() - base_loss) / 1e-7, original
            assert original - getattr(updated_model, name)[index] == pytest.approx(
                rate * gradient, abs=1e-5
            )


def test_toxicity_scores_match_sequential_transducers(spark, tmp_path):
    # Synthetic texts: random sequences of cue words, including insults.
    symbols = {words.split()[0]: Symbol(kind) for kind, words in ENGLISH_CUES.items()}
    symbols |= {punct: Symbol(punct) for punct in '.,"'} | {
        "asshole": Symbol("abuse", INSULT_WEIGHT)
    }
    rng = random.Random(0)
    texts = [
        rng.choices([*symbols, "table"], k=rng.randrange(12)) for _ in range(3_000)
    ]
    docs = table(enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA)
    data_dir = write_tables(
        {"documents": docs, "labels": table([], LABEL_SCHEMA)}, tmp_path
    )

    for doc_id, row in index_by_id(queries.toxicity_scores(spark, data_dir)).items():
        tape = [symbols.get(word, WORD) for word in texts[doc_id]]
        total_weight = 0.0
        for transducer in abuse_grammar.build_transducers():
            state = transducer.start
            for pos, symbol in enumerate(tape):
                state, tape[pos], weight = transducer.arc(state, symbol)
                total_weight += weight
        assert row.score == pytest.approx(1 / (1 + math.exp(4.5 - 1.4 * total_weight)))


def test_shards_match_reference_sort_and_split(spark, small_dir, sample):
    docs = [
        (doc_id, (*dimensions, len(text.encode()) + 16), text)
        for doc_id, text, *dimensions, _ in sample[0]
    ]

    def quantize_rank(axis: int, value: object) -> int:
        values = [point[axis] for _, point, _ in docs]
        return (
            (sum(other < value for other in values) + values.count(value) // 2)
            * 256
            // len(docs)
        )

    actual = index_by_id(queries.hilbert_shards(spark, small_dir))
    cells = np.array(
        [
            [quantize_rank(*axis_value) for axis_value in enumerate(point)]
            for _, point, _ in docs
        ]
    )
    curve_indices = hilbert_index(cells.T, 8).tolist()
    for (doc_id, point, text), index in zip(docs, curve_indices):
        row = actual[doc_id]
        assert (row.curve, row.size, row.text_crc32) == (
            index,
            point[2],
            zlib.crc32(text.encode()),
        )
    shards = [rank * 40 // len(docs) for rank in range(len(docs))]
    expected = [
        (shards[n], n - shards.index(shards[n]), index)
        for n, index in enumerate(sorted(curve_indices))
    ]
    assert (
        sorted((row.shard, row.slot, row.curve) for row in actual.values()) == expected
    )


def test_empty_input_writes_empty_shard_manifest(spark, tmp_path):
    write_shards(assign_shards(create_df(spark, []), 4), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "manifest")).collect() == []


def reference_capped_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = {}
    remaining_budget = Fraction(3 * sum(sizes.values()), 2)
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: float(weight * budget_per_weight)
                for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize(("documents", "sources"), [(3_000, 20), (200_000, 200_000)])
def test_targets_match_iterative_redistribution(spark, tmp_path, documents, sources):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(30), None, f"s{n % sources}") for n in range(documents)
    ]
    # Add an outlier that is far longer than the other document in its source.
    rows += [(-1, "w " * 40_000, None, None), (-2, "w w", None, None)]
    mix_df = queries.source_mix(
        spark, write_tables({"documents": table(rows, DOCUMENT_SCHEMA)}, tmp_path)
    )

    sizes = Counter()
    sampled_sizes = Counter()
    max_sizes = Counter()
    targets = {}
    for row in mix_df.toArrow().to_pylist():
        source, size = row["source"], row["size"]
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source], targets[source] = (
            sampled_sizes[source] + row["taken"],
            row["target"],
        )
        sizes[source], max_sizes[source] = sizes[source] + size, max(
            max_sizes[source], size
        )
    assert sizes.total() == sum(len(text.split()) for _, text, *_ in rows)
    for source, target in reference_capped_targets(sizes).items():
        assert math.isclose(targets[source], target)
        assert abs(sampled_sizes[source] - target) <= max_sizes[source]
