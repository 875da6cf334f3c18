"""Unit tests for column expressions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, md5

from closebook.functions import (
    accounts,
    amounts,
    evaluate_once,
    instruments,
    text,
    times,
)
from tests.compare import get_physical_plan, collect_rows
from tests.made_up import at, create_df, march


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases``, typed as ``dtype``, to its value."""

    def assert_cases(column_fn, dtype, cases):
        input_df = create_df(spark, f"x {dtype}", *((value,) for value in cases))
        results = [row[0] for row in collect_rows(input_df.select(column_fn("x")))]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_to_utc_resolves_dst_gaps_and_overlaps_as_standard_time(check):
    check(
        times.to_utc,
        "timestamp_ntz",
        {
            at(1, "16:00"): at(1, "22:00"),
            at(11, "16:00"): at(11, "21:00"),
            at(10, "01:59:59.999999"): at(10, "07:59:59.999999"),
            at(10, "02:30"): at(10, "08:30"),
            at(10, "03:00"): at(10, "08:00"),
            datetime(2024, 11, 3, 0, 59): datetime(2024, 11, 3, 5, 59),
            datetime(2024, 11, 3, 1, 0): datetime(2024, 11, 3, 7, 0),
            datetime(2024, 11, 3, 2, 0): datetime(2024, 11, 3, 8, 0),
            None: None,
        },
    )


def test_converts_utc_to_local_time_and_formats_with_offset(check):
    cases = {at(10, "07:59"): at(10, "01:59"), at(10, "08:00"): at(10, "03:00")}
    check(times.from_utc, "timestamp_ntz", cases)
    cases = {
        at(1, "22:00"): "2024-03-01 16:00:00-06:00",
        at(11, "21:00:01.5"): "2024-03-11 16:00:01-05:00",
        None: None,
    }
    check(times.zoned_time_text, "timestamp_ntz", cases)
    cases = {at(1, "22:00"): "2024-03-02 03:30:00+05:30"}
    check(lambda x: times.zoned_time_text(x, "Asia/Kolkata"), "timestamp_ntz", cases)


def test_formats_timestamp_in_session_time_zone_dst_gap(check):
    gap_time = at(10, "02:30:00.1205")
    check(
        times.iso_utc_text,
        "timestamp_ntz",
        {gap_time: "2024-03-10T02:30:00.120500Z", None: None},
    )
    cases = {
        gap_time: "2024-03-10 02:30:00.120",
        at(1, "00:00"): "2024-03-01 00:00:00.000",
    }
    check(lambda x: times.format_wall_time(x, 3), "timestamp_ntz", cases)
    check(times.compact_day_text, "timestamp_ntz", {gap_time: "20240310"})


def test_dates_and_timestamps_are_parsed_strictly(check):
    invalid = dict.fromkeys(
        ["20230229", "2024-03-01", "202403011", "20240301\n", "00000101", ""]
    )
    check(times.parse_compact_day, "string", {"20240229": date(2024, 2, 29), **invalid})
    invalid = dict.fromkeys(
        ["2024-3-1", "2024-02-30", " 2024-03-01", "2024-03-01T00", None]
    )
    check(times.parse_iso_day, "string", {"2024-03-01": march(1), **invalid})
    cases = {
        "2024-03-10 02:30:00": at(10, "02:30"),
        "2024-03-10 25:00:00": None,
        "2024": None,
    }
    check(times.parse_wall_time, "string", cases)
    cases = {
        "2024-03-01T22:00:00.25Z": at(1, "22:00:00.25"),
        "2024-03-01 22:00:00": None,
    }
    check(times.parse_iso_utc, "string", cases)


def test_epoch_micros_are_null_outside_valid_range(check):
    min_micros, max_micros = times.VALID_MICROS_RANGE
    cases = {datetime(2009, 1, 1): min_micros, datetime(2100, 1, 1): max_micros}
    check(
        times.epoch_micros,
        "timestamp_ntz",
        {**cases, datetime(2100, 1, 1, 0, 0, 0, 1): None},
    )
    cases = {
        min_micros + 1: datetime(2009, 1, 1, 0, 0, 0, 1),
        min_micros - 1: None,
        2**63 - 1: None,
    }
    check(times.from_epoch_micros, "bigint", cases)


def test_daily_cutoff_is_inclusive(check):
    cases = {
        at(1, "16:00"): march(1),
        at(1, "16:00:00.000001"): march(2),
        at(1, "00:00"): march(1),
    }
    check(lambda x: times.cut_day(x, time(16)), "timestamp_ntz", cases)


def test_weekends_roll_back_to_friday(check):
    cases = {
        march(1): march(1),
        march(2): march(1),
        march(3): march(1),
        march(4): march(4),
    }
    check(times.roll_to_friday, "date", cases)
    check(
        times.previous_business_day,
        "date",
        {march(4): march(1), march(5): march(4), None: None},
    )


def test_nano_amount_sums_exceed_int64_without_overflow(spark):
    df = create_df(
        spark, "side string, x bigint", ("S", -(2**63)), (None, 2**63 - 1), ("B", None)
    )
    sums_df = df.agg(
        F.sum(amounts.signed_quantity("x")), amounts.exact_sum("x", lit(False))
    )
    assert collect_rows(sums_df) == [(2**64 - 1, 0)]


def test_add_money_preserves_nine_decimal_places(check):
    large_amount = Decimal("2" + "0" * 28)
    cases = {
        Decimal("1.000000001"): Decimal("2.000000002"),
        large_amount: 2 * large_amount,
        None: None,
    }
    check(lambda x: amounts.add_money(x, x), amounts.MONEY, cases)


def test_deterministic_sum_is_order_independent(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 10) for _ in range(500)]
    permuted_rows = [(n, x) for n in range(8) for x in rng.sample(values, len(values))]
    grouped = create_df(spark, "n int, x double", *permuted_rows).groupBy("n")
    _, deterministic_sums, builtin_sums = zip(
        *collect_rows(grouped.agg(amounts.deterministic_sum("x"), F.sum("x")))
    )
    assert len(set(builtin_sums)) > 1
    assert set(deterministic_sums) == {math.fsum(values)}


def test_plain_decimal_rejects_other_number_formats(check):
    invalid = dict.fromkeys(
        ["1e3", "+1", ".5", "1.", " 1", "1\n", "NaN", "١", "", None]
    )
    check(text.plain_decimal, "string", {"-0.50": "-0.50", "7": "7", **invalid})


def test_symbol_map_ignores_non_numeric_values(check):
    # Synthetic map strings, deliberately malformed.
    check(
        lambda x: text.symbol_value(text.parse_symbol_map(x), lit("A b")),
        "string",
        {
            '"A b"=>"1.5"': 1.5,
            '"X" => "1" , "A b" => "-2e3" ': -2000.0,
            '"X"=>NULL, junk,, "A b"=>"+.5"': 0.5,
            '"A b"=>"1", "A b"=>"2"': 1.0,
            '"A b"=>NULL, "X"=>"1"': None,
            '"A b"=>"NaN"': None,
            '"A b"=>"1e999"': None,
            '"A b"=>"1d"': None,
            '"A b"=>"1"=>"2"': None,
            '"a B"=>"1"': None,
            "": None,
            None: None,
        },
    )


def test_derives_endpoint_and_holding_account_from_account_name(check):
    cases = {
        "NORV-1-M": "NORV",
        "LEND-TILV-1": "TILV",
        "LEND": "LEND",
        "LENDX-A": "LENDX",
    }
    check(accounts.endpoint_of, "string", cases)
    cases = {
        "A Margin Loan Margin Loan": "A Margin Loan",
        "A margin loan": "A margin loan",
    }
    check(accounts.holding_account, "string", cases)


def test_futures_contract_sizes(check):
    check(
        instruments.futures_size,
        "string",
        {"ETHH4": 50, "BTCH4": 5, "MBTH4": 1, "ethH4": 1},
    )


def test_evaluate_once_prevents_inlining_into_filters(spark):
    df = spark.range(3).withColumn(
        "digest", evaluate_once(md5(col("id").cast("string")))
    )
    filtered_df = df.where((col("digest") > "0") & (length("digest") == 32))
    assert get_physical_plan(filtered_df).count("md5(") == 1
    assert filtered_df.count() == 3
