"""Test the FM-index and benchmark contamination detection against a brute-force scan."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import decontamination
from closebook.llm.decontamination import find_contamination, remove_spans
from closebook.llm.fm_index import NO_SYMBOL, FmIndex, build_suffix_array
from tests.compare import get_physical_plan
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    index_by_id,
    create_df,
    generate_text,
    table,
    write_tables,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=200)
PATTERNS = st.lists(
    st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1, max_size=8
)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


@given(SEQUENCES)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(SEQUENCES, PATTERNS, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_fm_index_locates_every_occurrence(symbols, patterns, sample_interval):
    padded_patterns = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns]
    )
    matches = FmIndex(np.array(symbols), sample_interval).find(padded_patterns)
    assert sorted(zip(*matches)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (4, {}),
        (1, {}),
        (5, {"shard_bytes": 200, "block_bytes": 12}),
        (4, {"shard_bytes": 200, "block_bytes": 20, "broadcast_bytes": 60}),
    ],
)
def test_hits_and_item_ids_match_brute_force(spark, window, limits):
    rng = random.Random(0)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcé7") + rng.choice([" ", "-", ",\n"]) for _ in range(n_words)
        )

    items = [(n, generate_random_text(rng.randint(2, 8))) for n in range(5, 15)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "..."),
        (None, "7 7"),
        (23, "no such"),
    ]
    texts = [*(generate_random_text(rng.randint(1, 80)) for _ in range(40)), None, ""]
    docs = create_df(spark, enumerate(texts))
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)
    actual = index_by_id(find_contamination(docs, benchmark_df, window, **limits))

    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item in items:
            item, length = words_of(item), min(len(words_of(item)), window)
            ngrams = [
                item[i : i + length] for i in range(len(item) - length + 1) if item
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + length] in ngrams
            ):
                hit_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(matched_item_ids - {"None"})
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )
        assert not any(span.stop in hit_positions for span in row.spans)


def test_blocks_reuse_one_index_without_materialising_text(
    spark, tmp_path, monkeypatch
):
    build_count = spark.sparkContext.accumulator(0)

    def fm_index_spy(symbols):
        build_count.add(1)
        return FmIndex(symbols)

    monkeypatch.setattr(decontamination, "FmIndex", fm_index_spy)
    items = [(n, generate_text(n, 50)) for n in range(60)]
    data_dir = write_tables({"documents": table(items[::3], DOCUMENT_SCHEMA)}, tmp_path)
    block_bytes = sum(len(text) for _, text in items) // 10 + 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = find_contamination(
        docs, create_df(spark, items, ITEM_SCHEMA), block_bytes=block_bytes
    )

    assert all(
        row.item_ids == [str(row.doc_id)] and row.n_hit == 50
        for row in result_df.collect()
    )
    assert build_count.value == 1
    assert (
        result_df.inputFiles() == docs.inputFiles()
        and "Exchange" not in get_physical_plan(result_df)
    )


def test_flags_five_percent_overlap_and_respects_document_boundaries(spark):
    item = generate_text(0, 13, "ol")
    head, tail = item.split(" ", 1)
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{generate_text(1, 248)} {item}",
        head,
        tail,
    ]
    docs = create_df(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    result_df = find_contamination(docs, create_df(spark, [(1, item)], ITEM_SCHEMA))
    assert result_df.select("n_hit", "contaminated").collect() == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
    ]


def test_removes_matched_spans_and_empty_benchmark_is_noop(spark):
    docs = create_df(
        spark,
        [(1, "Größe: What is 2+2? Four 😀. what IS 2 2"), (2, None), (3, "clean")],
    )
    for items, expected_text in [
        ([(1, "what is 2 + 2")], "Größe: ? Four 😀. "),
        ([], index_by_id(docs)[1].text),
    ]:
        cleaned_df = remove_spans(
            find_contamination(docs, create_df(spark, items, ITEM_SCHEMA))
        )
        assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
            expected_text,
            None,
            "clean",
        ]
