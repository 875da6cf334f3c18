"""Tests for reports filtered by date, client or account, and for incremental daily positions."""

from __future__ import annotations

import re
from datetime import time
from functools import partial

import pytest
from pyspark.sql.functions import col

from closebook.expected_sql import build_expected_sql
from closebook.jobs.daily_positions import DailyPositions
from closebook.jobs.dated_reports import (
    DATED_REPORTS,
    build_dated_report,
    write_dated_reports,
)
from closebook.period import Period
from closebook.plans.trading.fills import account_trading, client_trading
from closebook.session import run_concurrently
from closebook.sources.books import Books
from closebook.sources.schemas import TIME_COLUMNS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import at, books, march, make_records, table
from tests.outputs import read_all_reports, read_csv_rows, stopped_before_commit

SAMPLE_PERIOD = Period((march(1), march(11)))
SCAN_PATTERN = r"/(\w+)\.parquet.*PushedFilters: (.*), ReadSchema: (.*)"


def test_date_filter_is_pushed_down_and_matches_filtered_full_report(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def check_report(name, report):
        report_df = report.rows(Books(spark, small_dir), SAMPLE_PERIOD)
        for source, pushed_filters, read_schema in re.findall(
            SCAN_PATTERN, get_physical_plan(report_df)
        ):
            if source in TIME_COLUMNS and read_schema != "struct<account:string>":
                assert re.search("2024-03-1[123]", pushed_filters), (name, source)
        date_filter = f"{report.day}::DATE IN ('2024-03-01', '2024-03-11')"
        expected_sql = f"FROM ({build_expected_sql(name)}) WHERE {date_filter}"
        assert assert_matches_sql(report_df, expected_sql, small_dir), name

    reports = {
        name: report
        for name, report in DATED_REPORTS.items()
        if name != "contract_catalog"
    }
    run_concurrently(spark, *(partial(check_report, *item) for item in reports.items()))


def test_futures_net_positions_and_marks_use_custom_cutoff(spark):
    trades = make_records(
        "fill_time last_fill_quantity", (at(1, "09:30"), 2), (at(1, "09:30:01"), 5)
    )
    ticks = make_records(
        "tick_time price", (at(1, "15:40"), 10.0), (at(1, "15:41"), 11.0)
    )
    fills_df = table(
        spark, "fills", *trades, market="futures", symbol="F", trade_date=march(1)
    )
    prices_df = table(
        spark, "price_ticks", *ticks, feed="futures", endpoint="MERF", symbol="F"
    )
    source_books = books(spark, fills=fills_df, price_ticks=prices_df)
    positions_df = build_dated_report(
        source_books, "futures_net_positions", Period((march(1),), time(9, 30))
    )
    assert_rows_equal(positions_df.select("position", "mark_price"), [(2, 10.0)])


def test_contract_catalog_excludes_contracts_expired_before_report_day(spark):
    listings = make_records(
        "id expiration_time contract_size",
        (1, at(11, "00:00"), 1.0),
        (2, at(10, "23:59"), 2.0),
        endpoint="V",
        symbol="F",
        instrument_type="FUTURE",
    )
    source_books = books(spark, instruments=table(spark, "instruments", *listings))
    catalog_df = DATED_REPORTS["contract_catalog"].rows(source_books, SAMPLE_PERIOD)
    assert_rows_equal(
        catalog_df.select("report_day", "contract_size"),
        [(march(1), 2.0), (march(11), 1.0)],
    )


@pytest.mark.parametrize("padding", [0, 5_000])
def test_fill_summaries_accept_short_and_long_filter_lists(spark, padding):
    rows = make_records(
        "client account", ("a", "x"), ("b", "y"), (None, "x"), last_fill_quantity=10**9
    )
    fills_df = table(spark, "fills", *rows, market="crypto")
    extra_names = list(map(str, range(padding)))
    assert_rows_equal(
        client_trading(fills_df, ["b", *extra_names]).select("client", "quantity"),
        [("b", 1.0)],
    )
    assert_rows_equal(
        account_trading(fills_df, ["x", *extra_names]).select("account", "quantity"),
        [("x", 2.0)],
    )


def test_rerun_overwrites_only_requested_report_partitions(spark, small_dir, tmp_path):
    source_books = Books(spark, small_dir)
    reports = ["client_fill_summary", "client_pnl_by_type"]
    write_dated_reports(source_books, str(tmp_path), reports, SAMPLE_PERIOD)
    before = read_all_reports(tmp_path)
    partition = "client_fill_summary/day=2024-03-11"
    client = read_csv_rows(tmp_path / partition)[0]["client"]

    write_dated_reports(
        source_books, str(tmp_path), reports[:1], Period((march(11),)), clients=[client]
    )
    client_rows = [row for row in before[partition] if ("client", client) in row]
    assert read_all_reports(tmp_path) == before | {partition: client_rows} != before


def delivery(spark, arrival_day, *trades):
    rows = make_records(
        "trade_date side last_fill_quantity", *((march(d), s, q) for d, s, q in trades)
    )
    position_key = {"market": "futures", "account": "A", "symbol": "X"}
    return table(
        spark, "fills", *rows, insert_time=at(arrival_day, "23:59"), **position_key
    )


def test_late_fills_restate_positions_from_trade_date(spark, tmp_path):
    store = DailyPositions(spark, str(tmp_path))
    store.take_in(
        delivery(spark, 2, (2, "B", 5)).union(delivery(spark, 4, (4, "S", 5)))
    )
    late_fills_df = delivery(
        spark, 6, (1, None, 2), (1, "B", None), (3, "S", 2), (5, "B", 1), (6, "B", 9)
    )
    with stopped_before_commit("positions"):
        store.take_in(late_fills_df)
    assert store.restatements().isEmpty()
    for _ in range(2):
        store.take_in(late_fills_df)
    with pytest.raises(ValueError, match="2024-03-06 has been applied with other rows"):
        store.take_in(delivery(spark, 6, (6, "B", 9)))

    restatements_df = store.restatements().drop(
        "arrival_day", "market", "account", "symbol"
    )
    assert_rows_equal(
        restatements_df, [(march(1), 0, 2, 2), (march(2), 5, 7, 2), (march(5), 0, 1, 4)]
    )
    positions_df = store.positions([*map(march, range(1, 8))]).select(
        "report_day", "position"
    )
    expected = {1: 2, 2: 7, 3: 5, 5: 1, 6: 10, 7: 10}
    assert_rows_equal(
        positions_df, [(march(day), position) for day, position in expected.items()]
    )


def test_incremental_positions_match_full_rebuild(spark, small_dir, tmp_path):
    fills_df = Books(spark, small_dir).fills
    incremental, rebuilt = (
        DailyPositions(spark, str(tmp_path / name)) for name in ("kept", "rebuilt")
    )
    for day in (3, 11):
        incremental.take_in(
            fills_df.where(col("insert_time").cast("date") <= march(day))
        )
    run_concurrently(
        spark, lambda: incremental.take_in(fills_df), lambda: rebuilt.take_in(fills_df)
    )

    assert_rows_equal(incremental.positions(), collect_rows(rebuilt.positions()))
    expected_sql = build_expected_sql("late_fill_restatements")
    assert assert_matches_sql(incremental.restatements(), expected_sql, small_dir)
