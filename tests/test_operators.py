"""Test the generic operators against hand-computed cases and brute-force implementations."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, upper
from pyspark.sql.types import ByteType, DecimalType, StructType, VarcharType

from closebook.operators import joins, keyed, picks, reshape, series
from closebook.operators.asof import asof_join
from closebook.operators.conform import ColumnRule, TableRules, conform
from closebook.operators.days import (
    Calendar,
    carry_forward,
    previous_day_value,
    running_totals,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import at, create_df, march


@pytest.fixture
def readings(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 5),
        ("a", 2, 5),
        ("b", None, 1),
        (None, 3, 7),
    ]
    return create_df(spark, "k string, t int, v int", *rows)


def test_first_and_last_per_key_sort_nulls_first(readings):
    other_rows = [("b", None, 1), (None, 3, 7)]
    assert_rows_equal(
        picks.last_per_key(readings, ["k"], ["t", "v"]), [("a", 2, 5), *other_rows]
    )
    assert_rows_equal(
        picks.first_per_key(readings, ["k"], ["v"]), [("a", 2, None), *other_rows]
    )


def test_empty_key_list_selects_across_whole_dataframe(readings):
    assert_rows_equal(picks.last_per_key(readings, [], ["t"]), [(None, 3, 7)])
    assert_rows_equal(picks.last_per_key(readings.where("v > 99"), [], ["t"]), [])
    assert_rows_equal(picks.keep_earliest(readings, [], "t"), [("a", 1, 9)])


def test_keep_latest_preserves_ties_and_duplicates(readings):
    expected = [("a", 2, None), ("a", 2, 5), ("a", 2, 5), (None, 3, 7)]
    assert_rows_equal(picks.keep_latest(readings, ["k"], "t"), expected)


def test_membership_joins_do_not_duplicate_rows_or_match_nulls_by_default(
    spark, readings
):
    keys_df = create_df(spark, "k string", ("b",), ("b",), (None,))
    assert_rows_equal(joins.keep_listed(readings, keys_df, ["k"]), [("b", None, 1)])
    assert joins.anti_join(readings, keys_df, ["k"]).count() == 5
    flagged = joins.flag_listed(readings, keys_df, ["k"], "hit", nulls_match=True)
    assert_rows_equal(flagged.where("hit").select("k"), [("b",), (None,)])


def test_aliases_are_not_resolved_transitively(spark):
    aliases = create_df(spark, "name string, target string", ("a", "b"), ("b", "c"))
    names = create_df(spark, "n int, k string", (1, "a"), (2, "b"), (3, "z"), (4, None))
    expected = [(1, "b"), (2, "c"), (3, "z"), (4, None)]
    assert_rows_equal(joins.replace_aliases(names, "k", aliases), expected)


def test_calendar_lookups_match_brute_force(spark):
    calendar = Calendar((march(4), march(5), march(9), march(20)))
    lookup_days = [march(n) for n in range(1, 28)]
    result = create_df(spark, "d date", *((day,) for day in lookup_days)).select(
        "d",
        calendar.contains("d"),
        calendar.count_before("d"),
        calendar.latest_by("d", 3),
    )
    assert collect_rows(result) == [
        (
            day,
            day in calendar.days,
            sum(d < day for d in calendar.days),
            max((d for d in calendar.days if 0 <= (day - d).days <= 3), default=None),
        )
        for day in lookup_days
    ]


def test_carry_forward_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice("abc"), march(rng.randint(1, 30)), n) for n in range(40)]
    calendar = Calendar(tuple(march(n) for n in (3, 4, 5, 11, 12, 25)))
    expected = [
        (day, *row)
        for day in calendar.days
        for row in rows
        if row[1]
        == max((d for k, d, _ in rows if k == row[0] and d <= day), default=None)
    ]
    input_df = create_df(spark, "k string, d date, v int", *rows, ("a", None, 99))
    assert_rows_equal(carry_forward(input_df, ["k"], "d", calendar), expected)
    assert_rows_equal(carry_forward(input_df, ["k"], "d", Calendar(())), [])


def test_running_totals_and_previous_day_value(spark):
    rows = [("a", march(1), 1), ("a", march(2), 2), ("a", march(5), 4)]
    daily_df = create_df(spark, "k string, d date, v int", *rows)
    assert_rows_equal(
        running_totals(daily_df, ["k"], "d", {"v": F.sum("v")}),
        [
            ("a", march(1), march(2), 1),
            ("a", march(2), march(5), 3),
            ("a", march(5), None, 7),
        ],
    )
    lagged_df = daily_df.select("v", previous_day_value("v", ["k"], "d"))
    assert_rows_equal(lagged_df, [(1, None), (2, 1), (4, None)])


@pytest.mark.parametrize(
    "tolerance, rows_per_task",
    [(None, 1000), (timedelta(minutes=20), 1000), (timedelta(hours=1), 3)],
)
def test_asof_join_matches_brute_force(spark, tolerance, rows_per_task):
    rng = random.Random(3)

    def random_timestamp():
        return at(1, "00:00") + timedelta(minutes=5 * rng.randint(0, 60))

    rows = [
        (n, rng.choice(["a", "a", "b", "c", None]), random_timestamp())
        for n in range(150)
    ]
    rows += [rows[0]] * 60 + [(999, "a", None)]
    quotes = [(rng.choice("ab"), random_timestamp(), float(n)) for n in range(40)]

    def find_latest_quote(key, time):
        candidates = [(t, v) for k, t, v in quotes if k == key and time and t <= time]
        in_tolerance = [
            (t, v) for t, v in candidates if tolerance is None or time - t <= tolerance
        ]
        return max(in_tolerance, default=(None, None))

    null_quotes = [
        ("a", at(1, "03:01"), None),
        (None, at(1, "00:00"), 1.0),
        ("a", None, 1.0),
    ]
    joined = asof_join(
        create_df(spark, "n int, k string, t timestamp_ntz", *rows).repartition(4),
        create_df(
            spark,
            "k string, qt timestamp_ntz, v double",
            *quotes,
            *quotes[:5],
            *null_quotes,
        ),
        ["k"],
        "t",
        "qt",
        "v",
        tolerance,
        rows_per_task=rows_per_task,
    )
    assert_rows_equal(
        joined, [(n, key, time, *find_latest_quote(key, time)) for n, key, time in rows]
    )


def test_match_to_grid_bounds_are_inclusive(spark):
    times = ["10:10", "10:10:00.000001", "10:54:59.999999", "10:55"]
    ticks = create_df(
        spark, "n int, t timestamp_ntz", *((n, at(1, t)) for n, t in enumerate(times))
    )
    bounds = (timedelta(minutes=65), timedelta(minutes=10))
    matched = series.match_to_grid(ticks, "t", series.HOUR, *bounds, to="h").select(
        "n", hour("h")
    )
    assert_rows_equal(matched, [(0, 10), (0, 11), (1, 11), (2, 11), (3, 11), (3, 12)])


def test_resample_breaks_timestamp_ties_by_price(spark):
    rows = [(at(10, "02:00"), 5.0), (at(10, "02:00"), 3.0), (at(10, "02:59"), 1.0)]
    ticks = create_df(spark, "t timestamp_ntz, p double", *rows, (at(10, "03:00"), 7.0))
    assert_rows_equal(
        series.resample(ticks, [], "t", "p", series.HOUR),
        [
            (at(10, "02:00"), 3.0, 5.0, 1.0, 1.0, 3.0, 3),
            (at(10, "03:00"), *[7.0] * 5, 1),
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_apply_changes_matches_sequential_replay(spark, seed):
    rng = random.Random(seed)
    initial_rows = [(n, rng.randint(0, 60), n) for n in range(50)]
    choice = rng.choice
    changes = [
        (n, choice("IUUD"), 100 + n, choice(range(81)), choice([n, None]))
        for n in range(250)
    ]
    expected = list(initial_rows)
    for _, op, new_id, key, value in changes:
        if op == "I" and all(row[1] != key for row in expected):
            expected.append((new_id, key, value))
        elif op == "U":
            expected = [(i, k, value if k == key else v) for i, k, v in expected]
        elif op == "D":
            expected = [row for row in expected if row[1] != key]

    rng.shuffle(changes)
    target = create_df(spark, "id int, k int, v int", *initial_rows)
    batch = create_df(spark, "step int, op string, id int, k int, v int", *changes)
    assert_rows_equal(
        keyed.apply_changes(target, batch, ["k"], ["v"], ["step"]), expected
    )


def test_keyed_operations_and_update_idempotency(spark):
    target = create_df(
        spark, "id int, k string, v int", (1, "a", 1), (2, "a", 2), (3, "b", 3)
    )
    changes = create_df(
        spark, "step int, k string, v int", (2, "a", None), (1, "a", 8), (3, "z", 9)
    )

    def update(df):
        return keyed.update_by_key(df, changes, ["k"], ["v"], ["step"])

    expected = [(1, "a", None, True), (2, "a", None, True), (3, "b", 3, False)]
    assert_rows_equal(update(update(target)), expected)
    assert_rows_equal(keyed.delete_by_key(target, changes, ["k"]), [(3, "b", 3)])
    assert_rows_equal(keyed.missing_rows(target, changes, ["k"]), [(3, "z", 9)])
    assert_rows_equal(
        keyed.count_by_key(target, changes, ["k"]), [("a", 2, 2), ("z", 1, 0)]
    )


def test_conform_applies_rules_derived_from_schema(spark):
    schema = (
        StructType().add("code", VarcharType(2), nullable=False).add("n", ByteType())
    )
    rows = [
        (1, "ab", "127.9"),
        (2, "abc", "1"),
        (3, "", "1"),
        (4, "é", "128"),
        (5, "a", "x"),
    ]
    records = create_df(spark, "line int, CODE string, N string", *rows)
    assert_rows_equal(
        conform(records, TableRules.from_schema(schema), keep=["line"]),
        [
            (1, None, "ab", 127),
            (2, "code", None, None),
            (3, "code", None, None),
            (4, "n", None, None),
            (5, None, "a", None),
        ],
    )


def test_rules_can_rename_override_convert_and_drop(spark):
    names = ["account", "source", "currency", "note"]
    rules = (
        TableRules((*map(ColumnRule, names), ColumnRule("amount", DecimalType(5, 2))))
        .read_from("account", "Acct")
        .override("source", "import")
        .change("currency", convert=upper, default="usd")
        .drop("note")
        .rename("amount", "balance")
    )
    records = create_df(
        spark, "acct string, source string, amount string", ("A", "x", "1.005")
    )
    conformed = conform(records, rules)
    assert conformed.columns == ["error", "account", "source", "currency", "balance"]
    assert collect_rows(conformed) == [(None, "A", "import", "USD", Decimal("1.01"))]
    with pytest.raises(KeyError, match="note"):
        rules.drop("note")


def test_pivot_disambiguates_colliding_column_names(spark, configure):
    rows = [
        (march(1), ["USD", "usd"], [1.0, 2.0]),
        (march(1), ["D", "a.b"], [3.0, 4.0]),
    ]
    long_df = create_df(
        spark, "d date, names array<string>, amounts array<double>", *rows
    )
    names_by_day = reshape.collect_names_per_day(long_df, "d", "names")
    wide_df = reshape.pivot_arrays(long_df, "names", "amounts", names_by_day[march(1)])
    assert wide_df.columns == ["d", "D_", "USD", "a.b", "usd_"]
    assert_rows_equal(
        wide_df, [(march(1), 0.0, 1.0, 0.0, 2.0), (march(1), 3.0, 0.0, 4.0, 0.0)]
    )

    configure({"spark.sql.pivotMaxValues": "3"})
    assert reshape.collect_names_per_day(long_df, "d", "names") == names_by_day


def test_repeat_rows_uses_count_column(spark):
    df = create_df(spark, "k int, n bigint", (1, 0), (2, 1), (3, 20_001), (4, None))
    assert_rows_equal(
        reshape.repeat_rows(df, "n").groupBy("k").count(), [(2, 1), (3, 20_001)]
    )


def test_roll_up_preserves_non_matching_rows(readings):
    result = reshape.roll_up(readings, col("k") == "a", ["v"])
    assert_rows_equal(result, [("a", 1, 9), ("a", 2, 10), ("b", None, 1), (None, 3, 7)])


def test_lower_case_columns_rejects_name_collisions(spark):
    df = spark.range(1).selectExpr("id AS Px", "id AS PX")
    assert reshape.lower_case_columns(df, {"PX": "Close"}).columns == ["px", "close"]
    with pytest.raises(ValueError, match="px"):
        reshape.lower_case_columns(df)
