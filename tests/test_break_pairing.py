"""Tests for one-to-one break matching, checked against brute force on synthetic amounts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rank, spark_partition_id

from closebook.expected_sql import build_expected_sql
from closebook.jobs.ledger_check import write_break_pairing
from closebook.operators.matching import match_within_tolerance
from closebook.operators.numbering import with_row_position, with_preceding_aggregates
from closebook.sources.books import Books
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.outputs import read_csv_rows

ONE_PERCENT = Decimal("0.01")


def is_within_tolerance(a, b, tolerance):
    a, b = Fraction(a), Fraction(b)
    return abs(a - b) <= Fraction(tolerance) * max(abs(a), abs(b))


def best_of_all_matchings(lefts, rights, tolerance):
    """Return the maximum pair count and its negated minimum total difference, by brute force."""

    @cache
    def search(left_index, used_mask):
        if left_index == len(lefts):
            return 0, 0
        candidates = [search(left_index + 1, used_mask)]
        for right_index, right in enumerate(rights):
            if not used_mask >> right_index & 1 and is_within_tolerance(
                lefts[left_index], right, tolerance
            ):
                pair_count, score = search(left_index + 1, used_mask | 1 << right_index)
                candidates.append(
                    (pair_count + 1, score - abs(lefts[left_index] - right))
                )
        return max(candidates)

    return search(0, 0)


def best_of_ordered_matchings(lefts, rights, tolerance):
    """Like ``best_of_all_matchings``, but use sequence alignment on sorted amounts to scale."""
    rights = sorted(rights)
    row = [(0, 0)] * (len(rights) + 1)
    for left in sorted(lefts):
        prev_row, row = row, [(0, 0)]
        for (pair_count, score), skipped, right in zip(prev_row, prev_row[1:], rights):
            paired = [
                (pair_count + 1, score - abs(left - right))
            ] * is_within_tolerance(left, right, tolerance)
            row.append(max(row[-1], skipped, *paired))
    return row[-1]


def collect_paired_amounts(spark, groups, tolerance):
    """Return the (left, right) result amounts per group key, asserting that none is dropped."""

    def create_side_df(side_index):
        rows = [
            (key, amount)
            for key, sides in groups.items()
            for amount in sides[side_index]
        ]
        keys = pa.array([key for key, _ in rows], pa.int64())
        amounts = pa.array([amount for _, amount in rows], pa.decimal128(38, 9))
        return spark.createDataFrame(
            pa.table({"line": keys, "place": amounts})
        ).repartition(4)

    result_df = match_within_tolerance(
        create_side_df(0), create_side_df(1), ["line"], "place", tolerance
    )
    rows_by_key = defaultdict(list)
    for key, *amounts in collect_rows(
        result_df.select("line", "left.place", "right.place")
    ):
        rows_by_key[key].append(tuple(amounts))
    for key, sides in groups.items():
        for side_index, inputs in enumerate(sides):
            output_counts = Counter(row[side_index] for row in rows_by_key[key])
            assert all(
                output_counts[a] == inputs.count(a)
                for a in {*inputs, *output_counts} - {None}
            )
    return rows_by_key


def assert_optimal(spark, groups, tolerance, solver):
    for key, rows in collect_paired_amounts(spark, groups, tolerance).items():
        pairs = [row for row in rows if None not in row]
        assert all(is_within_tolerance(*pair, tolerance) for pair in pairs)
        actual = len(pairs), -sum(abs(a - b) for a, b in pairs)
        assert actual == solver(*groups[key], tolerance), groups[key]


def test_small_groups_match_brute_force(spark):
    rng = random.Random(0)

    def sample_amounts(values):
        return [rng.choice(values) for _ in range(rng.randrange(8))]

    domains = [range(-12, 13), range(20, 40), range(30, 90), [0, 10, 10, 11, 12, 13]]
    groups = {
        n: (sample_amounts(domains[n % 4]), sample_amounts(domains[n % 4]))
        for n in range(3000)
    }
    assert_optimal(spark, groups, Decimal("0.125"), best_of_all_matchings)


def test_large_groups_spanning_partitions_match_sequence_alignment(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)

    def sample_mixture(modes):
        return [round(rng.gauss(rng.choice(modes), 60)) for _ in range(300)]

    groups = {
        None: (sample_mixture([2000, 2300]), sample_mixture([2100, 2350, 2500])),
        1: ([1000] * 200 + [1009] * 100, [1000] * 150 + [991] * 100 + [1018] * 20),
    }
    assert_optimal(spark, groups, ONE_PERCENT, best_of_ordered_matchings)


def test_tolerance_boundary_is_exact_and_nulls_stay_unmatched(spark):
    large_amount = Decimal("1" + "0" * 26)
    below_boundary = Decimal("98999999999999999999999999.999999999")
    groups = {
        0: ([Decimal("100.000000100")], [Decimal("99.000000099")]),
        1: ([Decimal("100.000000099")], [Decimal("99.000000098")]),
        2: ([large_amount.copy_negate()], [Decimal("-99" + "0" * 24)]),
        3: ([below_boundary], [large_amount]),
        4: ([0], [0]),
        5: ([Decimal("0.000000001")], [Decimal("-0.000000001")]),
        6: ([None], [None]),
    }
    rows_by_key = collect_paired_amounts(spark, groups, ONE_PERCENT)
    assert [len(rows_by_key[key]) for key in groups] == [1, 2, 1, 2, 1, 2, 2]
    for invalid_tolerance in (Decimal(1), Decimal("0.0000001")):
        with pytest.raises(ValueError):
            collect_paired_amounts(spark, groups, invalid_tolerance)


def test_job_pairs_breaks_and_writes_each_exactly_once(spark, odd_dir, tmp_path):
    with connect_duckdb(odd_dir) as connection:
        breaks = connection.sql(build_expected_sql("reconciliation_breaks")).fetchall()
    groups = defaultdict(lambda: ([], []))
    expected = []
    for day, currency, side, _, balance in breaks:
        groups[day, currency][side == "report"].append(balance)
    for key, (ledger, report) in groups.items():
        pair_count, score = best_of_ordered_matchings(ledger, report, ONE_PERCENT)
        sizes = len(ledger), len(report)
        expected.append((*key, *sizes, pair_count, sum(sizes) - 2 * pair_count, -score))
    assert_rows_equal(
        write_break_pairing(Books(spark, odd_dir), str(tmp_path)), expected
    )

    def read_report(name):
        return [
            row
            for day_dir in (tmp_path / name).glob("day=*")
            for row in read_csv_rows(day_dir)
        ]

    def parse_break(row, side, prefix):
        account = row[f"{prefix}account"]
        balance = Decimal(row[f"{prefix}balance"])
        return row["date_utc"], row["currency"], side, account, balance

    written = [
        parse_break(row, s, f"{s}_")
        for row in read_report("break_pairs")
        for s in ("ledger", "report")
    ]
    assert written
    written += [parse_break(row, row["side"], "") for row in read_report("open_breaks")]
    assert Counter(written) == Counter((str(day), *rest) for day, *rest in breaks)


def test_running_aggregates_match_window_functions_and_split_skewed_key(
    spark, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS k", "id", "hash(id) AS v"
    )
    running_df = with_preceding_aggregates(
        df, ["k"], ["id"], total=(F.sum, "v"), top=(F.max, "v")
    )
    ordered_window = Window.partitionBy("k").orderBy("id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", F.sum("v").over(preceding_window), F.max("v").over(preceding_window)
    )
    assert_rows_equal(running_df.drop("sequence"), collect_rows(expected_df))
    group_size = count("*").over(Window.partitionBy("k"))
    ranked_df = df.select("*", rank().over(ordered_window) - 1, group_size)
    assert_rows_equal(with_row_position(df, ["k"], ["id"]), collect_rows(ranked_df))

    partition_stats = (
        running_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("total"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 1500
