"""Test candidate key discovery against an exhaustive search. The small tables are synthetic."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from closebook.operators import unique_keys
from closebook.operators.unique_keys import describe_keys, find_minimal_keys
from closebook.session import run_concurrently
from closebook.sources.books import table_path
from closebook.sources.keys import (
    TableRegistry,
    candidate_key_discovery,
    find_candidate_keys,
)
from closebook.sources.schemas import PRIMARY_KEYS
from tests.compare import assert_rows_equal
from tests.made_up import create_df


def reference_candidate_keys(rows, column_names):
    """Find minimal keys by a depth-first search of column subsets, pruning at unique subsets."""
    rows = list(set(rows))
    encoded_columns = []
    for col_idx in range(len(column_names)):
        value_ids = {}
        encoded_columns.append(
            np.array(
                [value_ids.setdefault(row[col_idx], len(value_ids)) for row in rows],
                int,
            )
        )

    def find_unique_subsets(prefix, duplicate_indices, group_ids):
        for col_idx in range(prefix[-1] + 1 if prefix else 0, len(column_names)):
            subgroup_ids = (
                group_ids * len(rows) + encoded_columns[col_idx][duplicate_indices]
            )
            _, subgroup_ids, sizes = np.unique(
                subgroup_ids, return_inverse=True, return_counts=True
            )
            if (is_duplicate := sizes[subgroup_ids] > 1).any():
                yield from find_unique_subsets(
                    (*prefix, col_idx),
                    duplicate_indices[is_duplicate],
                    subgroup_ids[is_duplicate],
                )
            else:
                yield (*prefix, col_idx)

    minimal_keys = []
    for subset in sorted(
        find_unique_subsets((), np.arange(len(rows)), np.zeros(len(rows), int)), key=len
    ):
        if not any(set(key) < set(subset) for key in minimal_keys):
            minimal_keys.append(subset)
    return {
        tuple(column_names[i] for i in key): sum(
            any(row[i] is None for i in key) for row in rows
        )
        for key in minimal_keys
    }


def test_source_table_keys_match_exhaustive_search(spark, odd_dir):
    expected = []
    for table_name in PRIMARY_KEYS:
        arrow_table = pq.read_table(table_path(odd_dir, table_name))
        rows = zip(*(column.to_pylist() for column in arrow_table.columns))
        for key, null_count in reference_candidate_keys(
            rows, arrow_table.column_names
        ).items():
            expected.append((table_name, ",".join(key), len(key), null_count))
    assert_rows_equal(candidate_key_discovery(spark, odd_dir), expected)


def random_table(seed):
    rng = random.Random(seed)
    domains = [[None, *range(rng.choice([1, 2, 4, 9, 40]))] for _ in range(7)]
    return [tuple(map(rng.choice, domains)) for _ in range(rng.choice([12, 60, 300]))]


def assert_finds_all_keys(spark, seed, sample_rows):
    rows = random_table(seed)
    column_names = ["row", "tag", "probe", "c1", "c0", "a b", "x.y"]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=list("abcdefg"))).toDF(
        *column_names
    )
    assert set(find_minimal_keys(df, sample_rows)) == set(
        reference_candidate_keys(rows, column_names)
    )


def test_keys_are_independent_of_sample_size(spark):
    cases = enumerate([0, 2, 10, 1000])
    run_concurrently(
        spark, *(partial(assert_finds_all_keys, spark, *case) for case in cases)
    )


def test_keys_are_unaffected_by_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(unique_keys, "_hash", lambda name: xxhash64(name) % 2)
    assert_finds_all_keys(spark, seed=5, sample_rows=10)


def test_single_duplicate_outside_sample_invalidates_key(spark):
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id = 49999, 20000, id) AS almost",
        "id % 2 AS parity",
        "if(id % 3 = 0, -1, id) AS hot",
    )
    assert find_minimal_keys(df, sample_rows=100) == [
        ("almost", "parity"),
        ("almost", "hot"),
    ]


@pytest.mark.parametrize(
    "rows, keys",
    [
        ([], [("text",), ("number",)]),
        ([("a", 1.0), ("a", 1.0)], [("text",), ("number",)]),
        ([(None, 0.0), ("", -0.0)], [("text",)]),
        ([("a", None), ("A", None), ("a ", None)], [("text",)]),
        ([(None, 0.0), (None, -0.0), (None, 1.0), ("a", 1.0)], [("text", "number")]),
    ],
)
def test_compares_values_exactly_and_ignores_duplicate_rows(spark, rows, keys):
    assert (
        find_minimal_keys(create_df(spark, "text string, number double", *rows)) == keys
    )


def test_null_key_count_ignores_duplicate_rows(spark):
    df = create_df(
        spark, "a int, b int", (None, 1), (None, 1), (1, None), (None, None), (2, 2)
    )
    key_stats = describe_keys(df, [("a",), ("a", "b")])
    assert_rows_equal(key_stats, [(["a"], 2), (["a", "b"], 3)])


def test_plan_constraints_do_not_grow_exponentially_with_key_columns(spark):
    df = (
        spark.range(10)
        .selectExpr(*(f"nullif(id, {n}) AS x{n}" for n in range(10)))
        .checkpoint()
    )
    key_stats = describe_keys(df, [(name,) for name in df.columns])

    def get_max_constraint_count(plan):
        children = map(plan.children().apply, range(plan.children().size()))
        return max(
            [plan.validConstraints().size(), *map(get_max_constraint_count, children)]
        )

    assert (
        get_max_constraint_count(key_stats._jdf.queryExecution().optimizedPlan()) < 100
    )
    assert sorted(map(tuple, key_stats.collect())) == [
        ([name], 1) for name in df.columns
    ]


def test_values_repeated_across_days_do_not_cause_full_shuffle(spark, monkeypatch):
    collision_counts = []
    find_collisions = unique_keys._clashes

    def record_collisions(df, probes):
        collision_counts.append((collisions := find_collisions(df, probes)).count())
        return collisions

    monkeypatch.setattr(unique_keys, "_clashes", record_collisions)
    tickets = spark.range(60_000).selectExpr(
        "id % 50000 AS ticket", "id div 50000 AS day"
    )
    assert find_minimal_keys(tickets, sample_rows=1000) == [("ticket", "day")]
    assert collision_counts == [0]


@pytest.mark.parametrize("words, hashes", [(1, 2), (1, 2**62), (1024, 2**62)])
def test_prefilter_retains_all_key_collisions_and_duplicate_rows(
    spark, monkeypatch, words, hashes
):
    original_hash = unique_keys._hash
    monkeypatch.setattr(unique_keys, "_hash", lambda name: original_hash(name) % hashes)
    monkeypatch.setattr(unique_keys, "FILTER_WORDS", words)
    monkeypatch.setattr(unique_keys, "_FEW_ROWS", 0)
    rng = random.Random(1)
    column_names = list("abcdef")
    domains = [[None, *range(size)] for size in (0, 2, 9, 40, 40, 200)]
    rows = [tuple(map(rng.choice, domains)) for _ in range(400)]
    rows += rows[:200] + rows[:50]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=column_names))
    expected = reference_candidate_keys(rows, column_names).items()
    assert_rows_equal(
        find_candidate_keys({"t": df}),
        [("t", ",".join(k), len(k), n) for k, n in expected],
    )


def test_discovered_key_becomes_default_for_keyed_writes(spark):
    schema = "ticket int, amount int, account string, day int"
    df = create_df(spark, schema, (None, 5, "x", 1), (2, 6, "x", 2), (3, 7, "y", 1))
    registry = TableRegistry()
    assert registry.discover("cash", df, avoid=["amount"]) == ("account", "day")
    updates = create_df(spark, "account string, day int, amount int", ("x", 1, 9))
    assert_rows_equal(
        registry["cash"].update(updates).select("amount"), [(9,), (6,), (7,)]
    )
    with pytest.raises(ValueError, match="no key without"):
        registry.discover("cash", df.select("amount"), avoid=["amount"])
