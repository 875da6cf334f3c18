"""Tests for batch job outputs and for idempotency across reruns and restarts."""

from __future__ import annotations

import logging
import shutil
from datetime import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from closebook.expected_sql import build_expected_sql
from closebook.jobs import fill_loads
from closebook.jobs.bank_loads import BankBalanceStore, write_updated_balances
from closebook.jobs.daily_summary import (
    POSITION_FILE,
    DailySummary,
    write_position_summaries,
)
from closebook.jobs.ledger_check import write_ledger_check
from closebook.jobs.nav_report import write_nav_report, write_strategy_report
from closebook.jobs.venue_balances import write_venue_balances
from closebook.period import Period
from closebook.plans.inbox.bank_changes import CHANGE_RULES
from closebook.sinks.reports import ReportFolder
from closebook.sources.books import Books
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tests.made_up import at, books, inbox, march, make_records, table
from tests.outputs import (
    INJECTED_FAILURE_MESSAGE,
    read_all_reports,
    read_csv_rows,
    stopped_before_commit,
)

SAMPLE_PERIOD = Period((march(3), march(11)))


def expected_sql_for_sample_period(query_name, date_column="report_day"):
    return f"FROM ({build_expected_sql(query_name)}) WHERE {date_column} IN (DATE '2024-03-03', DATE '2024-03-11')"


@pytest.fixture(scope="module")
def firm(spark, small_dir):
    return Books(spark, small_dir)


@pytest.fixture(scope="module")
def whole_close(firm, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("close")
    DailySummary(firm, str(out_dir)).run()
    return out_dir


def test_daily_close_writes_six_reports_and_three_notices_per_day(whole_close):
    assert sorted(
        name for name in read_all_reports(whole_close) if "2024-03-10" in name
    ) == [
        "asset_and_open_positions/cut_utc=2024-03-10_210000",
        "exchange_balance_summary/day=2024-03-10",
        "futures_days/day=2024-03-10",
        "older_cash/day=2024-03-10",
        "open_positions_with_futures/cut_utc=2024-03-10_210000",
        "trading_client_detail/day=2024-03-10",
        "trading_client_summary/day=2024-03-10",
        "trading_product_summary/day=2024-03-10",
        "unmapped_accounts/day=2024-03-10",
    ]
    sunday_stale_cash = read_csv_rows(whole_close / "older_cash/day=2024-03-03")
    assert {row["kind"] for row in sunday_stale_cash} == {"bank", "broker"}
    [futures] = read_csv_rows(whole_close / "futures_days/day=2024-03-03")
    assert (futures["used_date"], futures["rollback_days"]) == ("2024-03-01", "2")
    assert read_csv_rows(whole_close / "unmapped_accounts/day=2024-03-03")


def test_client_summary_pivots_on_products_of_each_day(whole_close, small_dir):
    summary = connect_duckdb(small_dir).sql(
        expected_sql_for_sample_period("trading_client_summary", "trade_date")
    )
    expected = summary.fetchall()
    assert expected
    for day, client, symbol, products, positions in expected:
        report_rows = read_csv_rows(whole_close / f"trading_client_summary/day={day}")
        [row] = [
            row
            for row in report_rows
            if (row["client"], row["symbol"]) == (client, symbol)
        ]
        default_positions = {
            name: 0.0
            for expected_row in expected
            if expected_row[0] == day
            for name in expected_row[3]
        }
        actual_positions = {name: float(value) for name, value in list(row.items())[3:]}
        assert actual_positions == default_positions | dict(zip(products, positions))


def test_partial_close_restarted_after_failure_matches_full_close(
    firm, whole_close, tmp_path
):
    shutil.copytree(whole_close, tmp_path, dirs_exist_ok=True)
    other_day_files = set(tmp_path.glob("*/*2024-03-04*/*.csv"))
    rerun_day_files = set(tmp_path.glob("*/*2024-03-11*/*.csv"))
    original_write = ReportFolder.write

    def fail_on_position_file(folder, report, df):
        if report == POSITION_FILE:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_write(folder, report, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(ReportFolder, "write", fail_on_position_file)
        DailySummary(firm, str(tmp_path), SAMPLE_PERIOD).run()
    totals = DailySummary(firm, str(tmp_path), SAMPLE_PERIOD).run()

    assert_matches_sql(
        totals, expected_sql_for_sample_period("daily_summary_run"), firm.data_dir
    )
    assert read_all_reports(tmp_path) == read_all_reports(whole_close)
    assert other_day_files and all(path.exists() for path in other_day_files)
    assert rerun_day_files and not any(path.exists() for path in rerun_day_files)


def test_warns_about_futures_date_fallback_and_skipped_days(firm, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        DailySummary(
            firm, str(tmp_path), Period((march(3), march(30)))
        ).write_open_positions()
    assert "futures of 2024-03-03 are those of 2024-03-01" in caplog.text
    assert "2024-03-30 is skipped" in caplog.text


def test_incremental_close_includes_late_arriving_fills(spark, firm, tmp_path):
    def run_close(fills, dir_name, incremental):
        input_books = Books(spark, firm.data_dir, fills=fills)
        out_dir = tmp_path / dir_name
        DailySummary(
            input_books, str(out_dir), Period((march(15),)), incremental
        ).write_open_positions()
        [partition_dir] = out_dir.glob("open_positions_with_futures/cut_utc=*")
        return sorted(tuple(row.items()) for row in read_csv_rows(partition_dir))

    late_fills = (
        firm.fills.where("market = 'futures'").drop_duplicates(["symbol"]).checkpoint()
    )
    overrides = {
        "trade_date": "DATE '2024-03-01'",
        "insert_time": "TIMESTAMP_NTZ '2024-03-15'",
    }
    overrides |= {
        "fill_time": "TIMESTAMP_NTZ '2024-03-01 09:00'",
        "last_fill_quantity": "1000L",
    }
    all_fills = firm.fills.union(
        late_fills.withColumns({c: expr(v) for c, v in overrides.items()})
    )

    baseline = run_close(firm.fills, "incremental", True)
    assert (
        baseline
        != run_close(all_fills, "incremental", True)
        == run_close(all_fills, "full", False)
    )
    recomputed_partitions = tmp_path.glob(
        "incremental/futures_trading/*/data/write=2-*/trade_date=*"
    )
    assert [partition.name for partition in recomputed_partitions] == [
        "trade_date=2024-03-01"
    ]


def test_position_summaries_do_not_require_source_tables(
    spark, whole_close, small_dir, tmp_path
):
    shutil.copytree(whole_close / POSITION_FILE.name, tmp_path / POSITION_FILE.name)
    marks = write_position_summaries(spark, str(tmp_path), SAMPLE_PERIOD)
    assert assert_matches_sql(
        marks, expected_sql_for_sample_period("position_file_marks"), small_dir
    )


def test_nav_report_for_selected_days_includes_previous_day(firm, tmp_path):
    statement = write_nav_report(firm, str(tmp_path), SAMPLE_PERIOD)
    assert assert_matches_sql(
        statement, expected_sql_for_sample_period("daily_nav_report"), firm.data_dir
    )
    assert {name.split("=")[1] for name in read_all_reports(tmp_path)} == {
        "2024-03-03",
        "2024-03-11",
    }

    def read_report(report):
        return read_csv_rows(tmp_path / report / "day=2024-03-11")

    summary = read_report("nav_summary")
    line_numbers = [
        int(row["line_no"]) for row in summary if row["section"] == "exchange"
    ]
    assert line_numbers == sorted(line_numbers) and summary[-1]["label"] == "net_assets"
    date_columns = {
        "asset_detail": "date_utc",
        "loan_detail": "date_utc",
        "prices": "mark_date",
    }
    for report, date_column in date_columns.items():
        assert {row[date_column] for row in read_report(report)} == {
            "2024-03-10",
            "2024-03-11",
        }
    assert {row["book"] for row in read_report("assets_and_loans")} == {"asset", "loan"}
    assert read_csv_rows(tmp_path / "older_cash/day=2024-03-03")


def test_strategy_lines_are_sorted_by_strategy_and_line_number(firm, tmp_path):
    strategy_nav = write_strategy_report(firm, str(tmp_path), SAMPLE_PERIOD)
    assert assert_matches_sql(
        strategy_nav, expected_sql_for_sample_period("strategy_nav"), firm.data_dir
    )
    lines = read_csv_rows(tmp_path / "strategy_lines/day=2024-03-11")
    sort_keys = [(row["strategy"], int(row["line_no"])) for row in lines]
    assert sort_keys and sort_keys == sorted(sort_keys)
    assert all(row["value"] and row["previous_value"] for row in lines)


def test_venue_balances_respect_selected_days_and_custom_cutoff(firm, tmp_path):
    balances = write_venue_balances(firm, str(tmp_path), SAMPLE_PERIOD)
    assert assert_matches_sql(
        balances, expected_sql_for_sample_period("raw_exchange_balances"), firm.data_dir
    )
    evening_balances = write_venue_balances(
        firm, str(tmp_path), Period(SAMPLE_PERIOD.days, time(19))
    )
    assert (
        time(16, 5)
        < evening_balances.agg(F.max("as_of")).first()[0].time()
        <= time(19, 5)
    )
    assert len(read_all_reports(tmp_path)) == 4


def test_ledger_check_writes_sorted_rows_per_status(firm, tmp_path):
    classified_df = write_ledger_check(firm, str(tmp_path), SAMPLE_PERIOD)
    assert_matches_sql(
        classified_df,
        expected_sql_for_sample_period("nav_reconciliation", "date_utc"),
        firm.data_dir,
    )
    [totals] = read_csv_rows(tmp_path / "reconciliation_totals/day=2024-03-11")
    for status in ("included", "ignored"):
        rows = read_csv_rows(tmp_path / f"{status}_rows/day=2024-03-11")
        sort_keys = [(row["account"], row["currency"]) for row in rows]
        assert {row["status"] for row in rows} == {status} and sort_keys == sorted(
            sort_keys
        )
        notional = sum(float(row["notional"]) for row in rows)
        assert float(totals[f"{status}_notional"]) == pytest.approx(notional)


def test_change_files_are_applied_exactly_once(spark, tmp_path):
    header = "op,id,bank_account,currency,trade_date,balance\n"
    files = {
        "changes/1.csv": header + "U,0,B,USD,20240301,1\nI,2,B,USD,20240301,2\nX,3",
        "changes/2.csv": header + "D,0,A,USD,20240301\nI,4,A,USD,20240301,4\nY,5",
    }
    row = {
        "id": 1,
        "bank_account": "A",
        "currency": "USD",
        "trade_date": "20240301",
        "balance": 9,
    }

    def merge_files(file_count):
        inbox_files = inbox(spark, dict(list(files.items())[:file_count]))
        input_books = books(
            spark,
            bank_balances=table(spark, "bank_balances", row),
            inbox_files=inbox_files,
        )
        merged_df = BankBalanceStore(spark, str(tmp_path)).merge(input_books)
        return merged_df.select("id", "balance", "inserted")

    assert_rows_equal(merge_files(1), [(1, 9, False), (2, 2, True)])
    with stopped_before_commit("balances"):
        merge_files(2)
    assert BankBalanceStore(spark, str(tmp_path)).rejected_lines().count() == 1
    for _ in range(2):
        assert_rows_equal(merge_files(2), [(4, 4, True), (2, 2, True)])
    rejected_df = BankBalanceStore(spark, str(tmp_path)).rejected_lines()
    assert_rows_equal(
        rejected_df,
        [("changes/1.csv", 4, "op", "X,3"), ("changes/2.csv", 4, "op", "Y,5")],
    )


def test_update_preserves_column_dropped_from_change_rules(spark, tmp_path):
    row = {"id": 1, "bank_account": "A", "currency": "USD", "trade_date": "20240301"}
    change_csv = "op,id,bank_account,currency,trade_date,balance\nU,0,A,USD,20240301,5"
    input_books = books(
        spark,
        bank_balances=table(spark, "bank_balances", row, source="api", api_name="bank"),
        inbox_files=inbox(spark, {"changes/1.csv": change_csv}),
    )
    updated_df = write_updated_balances(
        input_books, str(tmp_path), CHANGE_RULES.drop("source")
    )
    assert_rows_equal(
        updated_df.select("balance", "source", "api_name"), [(5, "api", "bank")]
    )


def test_upsert_accepts_batches_with_missing_columns(spark, tmp_path):
    target = fill_loads.trades_table(spark, str(tmp_path))
    trade = {
        "tid": 1,
        "trade_date": march(1),
        "insert_time": at(1, "09:00"),
        "liquidity_flag": "T",
    }
    fill_loads.upsert_fills(target, "live", table(spark, "fills", trade, feed="live"))
    correction = table(
        spark, "fills", trade | {"trade_date": march(2)}, feed="backfill"
    )
    fill_loads.upsert_fills(target, "backfill", correction.drop("liquidity_flag"))
    actual_df = target.read().select("trade_date", "liquidity_flag", "versions")
    assert_rows_equal(actual_df, [(march(2), None, 2)])


def test_backfill_is_idempotent(spark, firm, tmp_path):
    target = fill_loads.fills_table(spark, str(tmp_path))
    target.append("live", firm.fills.where("feed = 'live'"))
    for batch_name in ("backfill", "backfill", "backfill resent"):
        fill_loads.insert_missing_fills(
            target, batch_name, firm.fills.where("feed = 'backfill'")
        )
    sql = "FROM fills WHERE feed = 'live' OR tid NOT IN (SELECT tid FROM fills WHERE feed = 'live')"
    assert assert_matches_sql(target.read(), sql, firm.data_dir)


def test_upserts_are_order_independent_and_idempotent(spark, firm, tmp_path):
    def upsert_feeds(*feeds):
        target = fill_loads.trades_table(spark, str(tmp_path / "-".join(feeds)))
        for feed in feeds:
            fill_loads.upsert_fills(target, feed, firm.fills.where(col("feed") == feed))
        return target.read()

    assert_rows_equal(
        upsert_feeds("backfill", "live", "backfill"),
        collect_rows(upsert_feeds("live", "backfill")),
    )


def load_fills(spark, path, mode, batch_name, fills):
    if mode == "upsert":
        target = fill_loads.trades_table(spark, str(path))
        fill_loads.upsert_fills(target, batch_name, fills)
    elif mode == "insert-missing":
        target = fill_loads.fills_table(spark, str(path))
        fill_loads.insert_missing_fills(target, batch_name, fills)
    else:
        target = fill_loads.fills_table(spark, str(path))
        target.append(batch_name, fills)
    return collect_rows(target.read())


@pytest.mark.parametrize("mode", ["append", "insert-missing", "upsert"])
def test_batches_are_deduplicated_by_content_not_name(spark, tmp_path, mode):
    trades = make_records("tid trade_date", (1, march(1)), (1, march(1)), (2, march(2)))
    initial_rows = load_fills(
        spark, tmp_path, mode, "monday", table(spark, "fills", *trades)
    )

    with pytest.raises(ValueError, match="'monday' was already used"):
        load_fills(spark, tmp_path, mode, "monday", table(spark, "fills", *trades[1:]))
    resent_df = (
        table(spark, "fills", *reversed(trades)).drop("liquidity_flag").repartition(2)
    )
    assert_rows_equal(
        load_fills(spark, tmp_path, mode, "monday, again", resent_df), initial_rows
    )


def test_insert_rerun_preserves_rows_that_overlap_later_batches(spark, tmp_path):
    trades = make_records("tid trade_date", (1, march(1)), (2, march(1)))
    backfill = table(spark, "fills", *trades)
    load_fills(spark, tmp_path, "insert-missing", "backfill", backfill)
    before_rerun = load_fills(
        spark, tmp_path, "append", "live", table(spark, "fills", trades[0])
    )
    after_rerun = load_fills(spark, tmp_path, "insert-missing", "backfill", backfill)
    assert len(before_rerun) == 3
    assert_rows_equal(after_rerun, before_rerun)
