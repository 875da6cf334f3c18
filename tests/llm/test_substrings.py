"""Compare substring removal with a brute-force sliding-window scan. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from closebook.llm.lempel_ziv import ReferenceIndex
from closebook.llm.seeds import link_seeds
from closebook.llm.substrings import remove_repeats, find_repeated_factors
from closebook.llm.words import WORD_PATTERN
from tests.llm.made_up import (
    index_by_id,
    replace_random_words,
    create_df,
    make_edge_case_tables,
    generate_text,
)


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def reference_removed_positions(rows, window):
    """Return the positions of the words to remove, keyed by document ID."""
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_removal_matches_reference(spark, rows, window):
    actual = index_by_id(remove_repeats(create_df(spark, rows), window))
    texts = dict(rows)
    assert len(actual) == len(rows)
    for doc_id, positions in reference_removed_positions(rows, window).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert [pos for span in row.spans for pos in range(*span)] == sorted(positions)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in positions
        ]
        assert row.n_removed == len(positions)


def generate_overlapping_texts():
    """Generate texts with exact duplicates, near duplicates and repeated passages, with random IDs."""
    rng = random.Random(1)
    texts = [generate_text(n, 700) for n in range(4)]
    for n in range(80):
        words, parts = rng.choice(texts).split(), []
        for _ in range(rng.randint(1, 6)):
            start = rng.randrange(len(words))
            parts += [*words[start : start + rng.choice([8, 19, 20, 21, 39, 300])]]
            parts += generate_text(rng.random(), rng.choice([0, 0, 1, 30])).split()
        texts += [" ".join(parts), replace_random_words(texts[n % 4], n % 30, 6)]
    texts += [texts[0], texts[1].upper(), "la " * 900, "do re mi " * 7, "do re mi " * 8]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_removal_matches_reference(spark):
    assert_removal_matches_reference(spark, generate_overlapping_texts(), window=20)


@pytest.mark.parametrize("window", [1, 9])
def test_two_word_vocabulary_matches_reference_without_broadcast_joins(
    spark, configure, window
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.choice([5, 30, 300])))) for n in range(20)
    ]
    assert_removal_matches_reference(spark, rows, window)


def test_each_factor_references_an_earlier_matching_span(spark):
    words = {doc_id: text.split() for doc_id, text in generate_overlapping_texts()}
    factors = find_repeated_factors(
        create_df(spark, generate_overlapping_texts())
    ).collect()
    assert factors
    for doc_id, _, start, stop, source_id, source_start in factors:
        assert stop - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start:stop] == words[source_id][source_start:][: stop - start]
        )


token_sequences = st.lists(st.integers(0, 2), max_size=40)


@given(token_sequences, token_sequences, st.integers(1, 6))
def test_factors_cover_exactly_the_matching_windows(reference, words, min_length):
    reference_ngrams = {
        tuple(reference[n : n + min_length]) for n in range(len(reference))
    }
    starts = [
        n
        for n in range(len(words) - min_length + 1)
        if tuple(words[n:][:min_length]) in reference_ngrams
    ]
    factors = list(
        ReferenceIndex(reference).long_factors(
            words, min_length, lambda _: len(reference)
        )
    )

    covered = {pos for start, stop, _ in factors for pos in range(start, stop)}
    assert covered == {
        start + offset for start in starts for offset in range(min_length)
    }
    assert all(
        words[start:stop] == reference[ref_start:][: stop - start]
        for start, stop, ref_start in factors
    )


def test_finds_match_spanning_two_short_greedy_factors():
    reference = ReferenceIndex([1, 2, 3, 0, 3, 4, 5, 6])
    assert list(reference.long_factors([1, 2, 3, 4, 5, 6], 4, lambda _: 8)) == [
        (2, 6, 4)
    ]


def test_handles_whitespace_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc y\r\nz "),
        (None, "a b c"),
        (3, None),
    ]
    result_df = remove_repeats(create_df(spark, [*rows, (4, " \n")]), window=3)
    assert sorted(
        result_df.select("doc_id", "text", "n_removed").collect(), key=str
    ) == [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (2, " x\n\ny\r\nz ", 3),
        (3, None, 0),
        (4, " \n", 0),
        (None, "", 3),
    ]


def test_texts_with_same_id_keep_one_copy_of_shared_passage(spark):
    result_df = remove_repeats(
        create_df(spark, [(1, "a b c x"), (1, "a b c y")]), window=3
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 3]


def test_preserves_other_columns(spark):
    docs_df = spark.createDataFrame(make_edge_case_tables()["documents"]).withColumn(
        "version", lit("own")
    )
    passthrough_df = docs_df.drop("text", "spans")
    assert (
        remove_repeats(docs_df)
        .select(passthrough_df.columns)
        .exceptAll(passthrough_df)
        .isEmpty()
    )


def test_passage_in_every_document_avoids_source_skew(spark):
    texts_df = spark.range(0, 2000, numPartitions=8).select(
        col("id").alias("doc"),
        col("id").alias("version"),
        lit(0).alias("start"),
        lit(generate_text(0, 20)).alias("text"),
    )
    source_counts = link_seeds(texts_df, 20, 20).groupBy("source_doc").count().collect()
    assert sum(count for _, count in source_counts) == 1999
    assert max(count for _, count in source_counts) < 2000 / 8 + 8
