"""Test phrase counts and collocations against reference implementations on synthetic text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.collocations import (
    count_phrases,
    fit_partitioner,
    score_phrases,
    top_collocations,
)
from closebook.llm.de_bruijn import Paths, Segments
from tests.compare import assert_rows_equal
from tests.llm.made_up import create_df, make_edge_case_tables, generate_text


def reference_phrase_counts(rows, longest):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[("und" if lang is None else lang,)] += len(words)
            for length in range(1, longest + 1):
                for start in range(len(words) - length + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + length]
                    ] += 1
    return counts


def reference_collocations(rows, top_k, min_count):
    counts = reference_phrase_counts(rows, 4)
    phrases_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    for (lang, *words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            f" {phrase} " in f" {' '.join(key[1:])} "
            for key, other_count in candidates.items()
            if 100 * other_count >= 80 * count
            and key[0] == lang
            and len(key) > len(words) + 1
        ):
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (counts[lang, *left], counts[lang, *right]) for left, right in splits
            ]
            left_count, right_count = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            score = 2_000_000 * count // (left_count + right_count)
            phrases_by_lang.setdefault(lang, []).append(
                (-score, -count, phrase.encode(), left_count, right_count)
            )
    return [
        (lang, rank, phrase.decode(), -neg_count, left_count, right_count, -neg_score)
        for lang, phrases in phrases_by_lang.items()
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(phrases)[:top_k], 1
        )
    ]


def generate_repetitive_text(seed):
    """Generate text from a small vocabulary and fixed phrases to force repeats, overlaps and ties."""
    rng = random.Random(seed)
    vocabulary = [
        *"a a A b c É é 😀 ￮ . , \n \t".split(" "),
        "new york",
        "as soon as it",
        "x x x x",
    ]
    return " ".join(
        rng.choices([*vocabulary, f"rare{seed % 40}"], k=rng.randrange(120))
    )


def assert_phrase_counts(docs, rows, longest, min_count):
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in reference_phrase_counts(rows, longest).items()
        if count >= min_count
    ]
    assert_rows_equal(count_phrases(docs, longest, min_count), expected)


ROWS = [
    (n, generate_repetitive_text(n), ["ka", None, "und", ""][n % 4]) for n in range(160)
]


@pytest.mark.parametrize(("longest", "min_count"), [(2, 1), (4, 3), (6, 2)])
def test_phrase_counts_match_reference(spark, longest, min_count):
    assert_phrase_counts(create_df(spark, ROWS), ROWS, longest, min_count)


def test_phrase_counts_match_reference_on_edge_cases(spark):
    docs_table = make_edge_case_tables()["documents"]
    rows = [tuple(row.values()) for row in docs_table.to_pylist()]
    assert_phrase_counts(
        spark.createDataFrame(docs_table), rows, longest=4, min_count=2
    )


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_reference_ranking(spark, top):
    result_df = top_collocations(create_df(spark, ROWS), top, min_count=5)
    result_df = result_df.select(
        "lang", "rank", "phrase", "count", "left", "right", "score"
    )
    assert_rows_equal(result_df, reference_collocations(ROWS, top, min_count=5))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .,\n")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert top_collocations(create_df(spark, rows), min_count=1).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 2**61 + 1
    left_count = 2**62 - 1
    right_count = 2**62 - 3
    rows = [
        ("ka", "x y", 2, phrase_count),
        ("ka", "x", 1, left_count),
        ("ka", "y", 1, right_count),
    ]
    rows.append(("ka", "", 0, left_count + right_count))
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, length long, count long"
    )
    [actual] = score_phrases(counts_df).collect()
    assert (actual.score, actual.words) == (
        2_000_000 * phrase_count // (left_count + right_count),
        left_count + right_count,
    )


def test_unary_paths_are_compacted_up_to_branching_node():
    texts = ["a b c d e f g", "a b c d e f g", "a b c d e f h"]
    segments = Segments.of(pa.array(texts), pa.array(["ka"] * 3))
    paths = Paths.compact(segments, 4, owners=np.zeros(21))
    path_texts = segments.spell(paths.starts, paths.edges + 3).to_pylist()
    assert dict(zip(path_texts, paths.weights)) == {
        "a b c d e f": 3,
        "d e f g": 2,
        "d e f h": 1,
    }


def test_hot_bigram_prefix_does_not_skew_buckets(spark):
    texts = [
        " ".join(f"of the {generate_text(n * 50 + k, 2)}" for k in range(50))
        for n in range(100)
    ]
    partitioner = fit_partitioner(
        create_df(spark, [(0, text, "ka") for text in texts]).select("text", "lang")
    )
    bucket_ids = partitioner.owners(
        Segments.of(pa.array(texts), pa.array(["ka"] * 100)), 4
    )
    assert (
        np.unique(bucket_ids, return_counts=True)[1].max()
        < 2 * len(bucket_ids) / partitioner.buckets
    )
