"""Tests for word tokenization, sampling, running totals and connected components."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from closebook.llm.components import connected_components, find_local_roots
from closebook.llm.ordering import RangePartitions
from closebook.llm.samples import collect_at_most, sample_by_column
from closebook.llm.words import WORD_PATTERN, iter_chunks, count_words, split_words
from tests.llm.made_up import create_df, generate_text, reference_connected_components

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\0\x1c\xa0aAbÉ😀.", max_size=12), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_on_lowercased_text(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [
        words.vocabulary.take(words.ids[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [
        re.findall(WORD_PATTERN, (t or "").encode().lower().decode()) for t in texts
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_chunks_contain_each_text_exactly_once(texts):
    chunks = [
        chunk.to_pylist() for chunk in iter_chunks(pa.array(texts, pa.string()), 8)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) < 8 for chunk in chunks
    )


def test_counts_words_and_end_markers_per_class_with_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8, to simulate corrupt text.
    docs = spark.sql(
        "VALUES ('A a b', true), (NULL, NULL), (string(X'6220FF'), false) t(text, m)"
    )
    counts = count_words(docs, col("m")).collect()
    assert sorted(counts) == [("", 1, 2), ("a", 2, 0), ("b", 1, 1), ("�", 0, 1)]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(min(n, 300), 10), "ka") for n in range(900)] + [
        (900, "rare", "ol")
    ]
    docs = create_df(spark, rows)
    sample = sample_by_column(docs, "lang", per_label=20, max_labels=2)

    texts = sample.collect(10**6)
    assert sample.population == {"ka": 900, "ol": 1}
    assert Counter(texts["label"].to_pylist()) == {"ka": 20, "ol": 1}
    assert len(texts["text"].unique()) == 21
    assert sample_by_column(docs.repartition(5), "lang", 20, 2).collect(10**6) == texts
    assert len(sample.collect(1)) == 2


def test_collect_at_most_raises_when_limit_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_running_totals_span_all_range_partitions(spark):
    weights = [n % 7 for n in range(500)]
    df = spark.createDataFrame(
        [(None, 5), *enumerate(weights)], "k long, w long"
    ).repartition(4)
    ranges = RangePartitions.measure(df, "k", ["w"])

    totals = ranges.with_totals_before(df).orderBy("k").collect()
    assert len(ranges.fences) > 8
    assert [row.w_before for row in totals] == list(accumulate([0, 5, *weights[:-1]]))
    assert ranges.total("w") == sum(weights) + 5


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*pairwise(chain), *((399, n) for n in range(200, 399)), (150, 150)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    expected = reference_connected_components(range(500), edges)

    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    assert sorted(components_df.collect()) == [
        (n, root) for n, root in expected.items() if n != root
    ]
    assert find_local_roots(np.arange(500), *np.array(edges).T).tolist() == list(
        expected.values()
    )
