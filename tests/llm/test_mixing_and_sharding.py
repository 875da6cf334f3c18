"""Tests for source targets, cube-method sampling, Hilbert indexing and shard assignment."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebook.llm.mixing import (
    LANDING_UNITS,
    apply_mix,
    sample_balanced_mix,
    run_flight_phase,
    assign_cyclic_weights,
    compute_source_targets,
    compute_corpus_stats,
)
from closebook.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.made_up import create_df


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with heavily skewed lengths, half of them from source ``b``."""
    rng = random.Random(0)
    sources = ["b", "b", "b", "B", "ä", None]
    texts = ["word " * int(rng.lognormvariate(3, 1)) for _ in range(1_200)]
    rows = [
        (n, text, f"l{rng.randrange(8)}", sources[n % 6])
        for n, text in enumerate(texts)
    ]
    return create_df(spark, [*rows, (1_200, None, None, "empty"), rows[0]])


def create_per_source_df(spark, column, values):
    return spark.createDataFrame(
        pa.table({"source": list(values), column: list(values.values())})
    )


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 60, "c": 230, None: 0}
    stats_df = compute_corpus_stats(
        create_df(spark, [(1, "w " * n, None, source) for source, n in sizes.items()])
    )

    def get_targets(weights):
        return dict(
            compute_source_targets(
                stats_df, create_per_source_df(spark, "weight", weights), 1.5
            ).collect()
        )

    assert get_targets({"a": 3, "b": 1, "c": 2, None: 3}) == {
        "a": 20,
        "b": 120,
        "c": 310,
        None: 0,
    }
    assert get_targets({"a": 1, "b": 0}) == {"a": 20, "b": 0, "c": 0, None: 0}


@pytest.mark.parametrize(
    "sizes", [np.arange(60.0, 0, -1) ** 2, np.full(60, 5.0), np.zeros(60)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    balancing_vars = np.array([sizes, np.ones(60)])
    probs = np.full(60, 0.3)
    results = np.array(
        [
            run_flight_phase(probs, balancing_vars, np.random.default_rng(seed))
            for seed in range(300)
        ]
    )

    assert results @ balancing_vars.T == pytest.approx(
        np.tile(balancing_vars @ probs, (300, 1))
    )
    assert ((results >= 0) & (results <= 1)).all()
    assert (results % 1 > 0).sum(axis=1).max() <= LANDING_UNITS
    assert results.mean(axis=0) == pytest.approx(probs, abs=0.11)


@pytest.mark.parametrize("block_size", [4_096, 50])
def test_each_source_meets_word_and_document_targets(docs, block_size):
    stats_df = compute_corpus_stats(docs)
    weights_df = assign_cyclic_weights(stats_df, [3, 1, 2])
    targets_df = compute_source_targets(stats_df, weights_df, budget=1.0)
    mix_rows = sample_balanced_mix(
        stats_df, targets_df, block_size=block_size
    ).collect()

    assert dict(weights_df.collect()) == {"B": 3, "b": 1, "empty": 2, "ä": 3, None: 1}
    assert len(mix_rows) == 1_202
    for source, target in targets_df.collect():
        rows = [row for row in mix_rows if row.source == source]
        rate = target / (sum(row.size for row in rows) or 1)
        assert {row.copies for row in rows} <= {int(rate), -int(-rate // 1)}
        assert (
            abs(sum(row.size * row.copies for row in rows) - target) <= 0.004 * target
        )
        assert (
            abs(sum(row.copies for row in rows) - rate * len(rows)) <= LANDING_UNITS / 2
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    targets_df = create_per_source_df(spark, "target", {"b": 9_000, None: 9_000})

    def count_copies(df, seed):
        mix_df = sample_balanced_mix(
            compute_corpus_stats(df), targets_df, seed, block_size=200
        )
        expected_counts = Counter(
            row.doc_id for row in mix_df.collect() for _ in range(row.copies)
        )
        assert (
            Counter(row.doc_id for row in apply_mix(df, mix_df).collect())
            == expected_counts
        )
        return expected_counts

    assert (
        count_copies(docs.repartition(7), 0)
        == count_copies(docs, 0)
        != count_copies(docs, 1)
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_balanced_contiguous_hilbert_ranges(docs, law):
    rows = assign_shards(docs, 7, law=law).orderBy("shard", "slot").collect()
    counts = Counter(row.shard for row in rows)
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size

    assert [row.size for row in rows] == [len(row.text or "") + 16 for row in rows]
    assert [row.slot for row in rows] == [
        slot for n in range(7) for slot in range(counts[n])
    ]
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)
    if law == "rows":
        assert set(counts.values()) == {171, 172}
    else:
        max_row_size = max(row.size for row in rows)
        assert all(
            abs(size - sizes.total() / 7) <= max_row_size for size in sizes.values()
        )
    assert (
        assign_shards(docs.repartition(5), 7, law=law)
        .orderBy("shard", "slot")
        .collect()
        == rows
    )


def test_tied_rows_spread_evenly_and_extra_shards_stay_empty(spark):
    duplicates_df = create_df(spark, [(n, "same", "ka", "site") for n in range(90)])
    assert set(
        dict(
            assign_shards(duplicates_df, 9).groupBy("shard").count().collect()
        ).values()
    ) == {10}
    assert assign_shards(duplicates_df, 200).agg(F.max("slot")).first()[0] == 0


def test_manifest_supports_data_skipping_on_either_dimension(spark, docs, tmp_path):
    write_shards(
        assign_shards(docs, 16, ["lang", "size"]), str(tmp_path), ["lang", "size"]
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))

    assert manifest_df.agg(F.sum("rows")).first()[0] == 1_202
    assert manifest_df.where("'l2' BETWEEN min_lang AND max_lang").count() <= 8
    assert manifest_df.where("max_size > 400").count() <= 8
