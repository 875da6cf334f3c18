"""End-to-end tests for the CLI commands and their printed output."""

from __future__ import annotations

import pytest

from closebook.jobs.book_tables import BOOK_DAY_KEY


@pytest.mark.parametrize(
    "line, printed",
    [
        ("freshness --data {data}", "position_snapshots"),
        ("nav --data {data} --out {out} --days 2024-03-04", "net_assets"),
        ("strategies --data {data} --out {out} --days 2024-03-04", "2024-03-04"),
        (
            "venue-balances --data {data} --out {out} --days 2024-03-04 --cut 17:30",
            "2024-03-04",
        ),
        ("reconcile --data {data} --out {out} --last 3", "ignored_notional"),
        (
            "client-balances --data {data} --clients nobody --accounts A B --show 1",
            "trader",
        ),
        ("report range_volatility --data {data} --show 200", "BTC"),
        (
            "report ohlc_daily_bars --data {data} --days 2024-03-04 --show 1",
            "2024-03-04",
        ),
        (
            "dated-reports --data {data} --out {out} --reports venue_marks",
            "venue_marks",
        ),
        (
            "marks 2024-03-11T21:00:00Z --data {data} --show 5",
            "2024-03-11 16:00:00-05:00",
        ),
        ("vol-surface 1709330400000000 --data {data} --show 5", "mark_iv"),
        ("contracts --data {data} --since 2024-03-01 --show 400", "derivative"),
        ("contracts --data {data} --symbols NONE --show 5", "standing"),
        ("daily-positions {data}/fills.parquet --out {out}", "crypto"),
        ("load-bank-changes --data {data} --out {out}", "changes/"),
        ("load-fills append {data}/fills.parquet --name all --out {out}", "backfill"),
        (
            "load-fills insert-missing {data}/fills.parquet --name all --out {out}",
            "backfill",
        ),
        ("load-fills upsert {data}/fills.parquet --name all --out {out}", "backfill"),
        ("stream net-positions --data {data} --out {out}", "crypto"),
        ("compact-backfill --out {out}", "corrected"),
        (
            "pair-breaks --data {data} --out {out} --days 2024-03-04 --tolerance 0.5",
            "2024-03-04",
        ),
        (
            "cross-rates --data {data} --days 2024-03-04 --into btc --show 200",
            "[USD, BTC]",
        ),
        ("calendar --data {data} --out {out}", "holidays"),
        (
            "value-dates --data {data} --days 2024-03-04 --roll preceding --show 1",
            "2024-03-01",
        ),
        ("risk-model --data {data} --out {out} --days 2024-03-01 2024-03-04", "BTC"),
        ("outages --data {data} --longer-than 86400 --show 1", "gap_seconds"),
        ("vol-grid --data {data} --deltas 33 --tenors 45 --show 1", "|45 "),
        ("keys daily_marks --data {data} --show 1", "mark_id"),
        (
            "report-at futures_positions 2024-03-14T17:00Z --data {data} --show 1",
            "2024-03-14",
        ),
        (
            "report futures_net_positions --data {data} --cut 09:30 --show 1",
            "mark_price",
        ),
    ],
)
def test_command_prints_expected_output(run, line, printed):
    assert printed in run(line)


def test_position_files_are_written_and_summarised(run):
    common_args = "--out {out} --days 2024-03-04 --cut 15:00"
    assert "trading_product_summary" in run(
        "daily-summary --incremental --data {data} " + common_args
    )
    assert "2024-03-04" in run("position-summaries " + common_args)


def test_position_history_is_written_and_queried(run):
    run("position-history --data {data} --out {out}")
    assert "futures" in run("positions-at 2024-03-04T16:00 --history {out} --show 500")


def test_sql_joins_published_bucketed_tables_without_shuffle(run):
    assert "fee_rate" in run("publish --data {data} --out {out} --buckets 3")
    join_clause = f"fills FULL JOIN books.trading_eod USING ({', '.join(BOOK_DAY_KEY)})"
    plan = run(
        "sql --data {data} --published {out} --show 1", f"EXPLAIN FROM {join_clause}"
    )
    assert "SelectedBucketsCount: 3" in plan and "Exchange" not in plan


def test_sql_binds_typed_parameters_and_saves_result(run, spark, tmp_path):
    parameters = '--param day=2024-03-04 --param feeds=["live"] --param n=20240304 --param word=a'
    sql = """SELECT DISTINCT feed, :n + 1 AS n, :word AS word FROM fills
             WHERE trade_date = :day AND array_contains(:feeds, feed)"""
    run("sql --data {data} --save {out}/result " + parameters, sql)
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        ("live", 20240305, "a")
    ]


def test_inbox_directory_overrides_inbox_table(run, tmp_path):
    (tmp_path / "note.txt").write_text("dropped by hand")
    assert "dropped by hand" in run(
        "sql --data {data} --inbox {out} --show 1", "FROM inbox_files"
    )


def test_reads_statements_and_yields_from_directory(run, spark, tmp_path):
    (tmp_path / "A_20240301.CSV").write_text("RECORD,TOTAL EQUITY\nM,12.5\n")
    yields_csv = "Type,Maturity Date,Adjusted YTM\nDeposit,2025-02-24,0.25\n"
    (tmp_path / "US_2024-03-01.csv").write_text(yields_csv)
    output = run("broker-statements {out} --show 5")
    assert "12.5" in output and "bad_name" in output
    assert "0.25" in run("zero-curves {out} --show 1")
    run("zero-curves {out} --save {out}/_curves")
    assert spark.read.parquet(f"{tmp_path}/_curves/*.parquet").count() == 361


@pytest.mark.parametrize(
    "line",
    [
        "zero-curves {out}",
        "report range_volatility --data {data}",
        "report range_volatility --data {data} --days 2024-03-04 --show 1",
        "report account_fill_summary --data {data} --clients X --show 1",
        "report bank_positions --data {data} --cut 12:00 --show 1",
    ],
)
def test_exits_on_missing_output_option_or_unsupported_option(run, line):
    with pytest.raises(SystemExit):
        run(line)
