"""Test foreign key and orphan discovery against an in-memory reference, using synthetic data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from closebook.operators.inclusions import ValueIndex
from tests.compare import assert_rows_equal
from tests.made_up import create_df


def reference_foreign_keys(
    value_counts: dict[tuple[str, str], Counter], min_percent: int
) -> tuple[list, list]:
    foreign_keys, orphans = [], []
    for (source, source_counts), (target, target_counts) in permutations(
        value_counts.items(), 2
    ):
        orphan_counts = {
            value: count
            for value, count in source_counts.items()
            if value not in target_counts
        }
        match_count = len(source_counts) - len(orphan_counts)
        if (
            source[0] != target[0]
            and match_count
            and 100 * match_count >= min_percent * len(source_counts)
        ):
            source_stats = (
                len(source_counts),
                len(orphan_counts),
                sum(orphan_counts.values()),
            )
            target_stats = match_count / len(
                target_counts
            ), target_counts.total() == len(target_counts)
            foreign_keys.append((*source, *target, *source_stats, *target_stats))
            orphans += [
                (*source, *target, str(value), count)
                for value, count in orphan_counts.items()
            ]
    return foreign_keys, orphans


def test_foreign_keys_and_orphans_match_pairwise_column_comparison(spark):
    rng = random.Random(3)
    tables = {}
    value_counts = {}
    strings = [None, "", " ", "a", "A", "é", *"012345"]
    numbers = [None, *range(-2, 12)]
    for table_name, row_count in {
        "tiny": 2,
        "small": 9,
        "large": 40,
        "none": 0,
    }.items():
        rows = [
            tuple(map(rng.choice, (strings, strings, numbers, numbers)))
            for _ in range(row_count)
        ]
        tables[table_name] = create_df(
            spark, "a string, b string, c int, d long", *rows
        )
        for col_idx, column in enumerate("abcd"):
            value_counts[table_name, column] = Counter(
                row[col_idx] for row in rows if row[col_idx] is not None
            )
    index = ValueIndex.of(tables)

    for min_percent in (50, 100):
        foreign_keys, orphans = reference_foreign_keys(value_counts, min_percent)
        assert foreign_keys and bool(orphans) == (min_percent < 100)
        assert_rows_equal(index.links(min_percent), foreign_keys)
        assert_rows_equal(index.orphans(min_percent), orphans)


def test_foreign_key_at_threshold_counts_all_rows_of_skewed_orphan_value(spark):
    value_expr = "string(if(id % 3 = 0, 99, id div 3 % 9)) AS `a.value`"
    trades = spark.range(30_000, numPartitions=6).selectExpr(
        value_expr, "1.5 AS holders"
    )
    accounts = spark.range(18).selectExpr("string(id) AS holder", "id AS value")
    index = ValueIndex.of({"trades": trades, "accounts": accounts})

    foreign_key = "trades", "a.value", "accounts", "holder"
    assert_rows_equal(index.links(90), [(*foreign_key, 10, 1, 10_000, 0.5, True)])
    assert_rows_equal(index.orphans(90), [(*foreign_key, "99", 10_000)])
    assert index.links(91).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        index.links(0)


def test_rejects_tables_without_string_or_integer_columns(spark):
    with pytest.raises(ValueError, match="no text or integer"):
        ValueIndex.of({"prices": create_df(spark, "price double", (1.0,))})


def test_links_command_lists_foreign_keys_or_orphans(run):
    command = "links fills instruments --data {data} --min-percent 50 --show 100"
    assert "target_is_unique" in run(command)
    assert "row_count" in run(f"{command} --orphans")
