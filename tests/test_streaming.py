"""Tests that live table results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebook.expected_sql import build_expected_sql
from closebook.sinks.tables import Load
from closebook.sources.books import stream_table, table_path
from closebook.sources.inbox import stream_inbox
from closebook.streaming.balances import BrokerCash, LatestBalances
from closebook.streaming.bars import HourlyBars
from closebook.streaming.fills import BackfillMatches, NetPositions
from closebook.streaming.positions import CurrentPositions
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import at, march, table
from tests.outputs import stopped_before_commit

OLD_TIMESTAMP = datetime(2020, 1, 1).timestamp()


@pytest.mark.parametrize(
    "live_table, last_written, name",
    [
        (LatestBalances, "balances", "stream_latest_balances"),
        (BrokerCash, "accounts", "stream_broker_statements"),
        (NetPositions, "positions", "stream_net_positions"),
        (BackfillMatches, "trades", "stream_backfill_corrections"),
        (HourlyBars, "bars", "stream_hourly_bars"),
        (CurrentPositions, "positions", "stream_open_positions"),
    ],
)
def test_handles_out_of_order_batches_and_crash(
    spark, odd_dir, tmp_path, live_table, last_written, name
):
    rows = pq.read_table(table_path(odd_dir, live_table.source))
    input_dir = Path(table_path(tmp_path, live_table.source))
    batch_size = len(rows) // 3 + 1
    input_dir.mkdir()

    def write_batch(index):
        pq.write_table(
            rows.slice(index * batch_size, batch_size), input_dir / f"{index}.parquet"
        )

    def run_stream():
        stream_df = stream_table(
            spark, str(tmp_path), live_table.source, max_batch_bytes=1
        )
        return live_table(spark, str(tmp_path / "table")).catch_up(stream_df)

    write_batch(0)
    run_stream()
    write_batch(1)
    with stopped_before_commit(last_written):
        run_stream()
    write_batch(2)
    os.utime(input_dir / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert assert_matches_sql(run_stream(), build_expected_sql(name), odd_dir)


def test_batch_replay_is_idempotent(spark, tmp_path):
    fill = {"market": "futures", "account": "A", "symbol": "X", "last_fill_quantity": 2}
    for batch_id in (0, 1, 1):
        positions = NetPositions(spark, str(tmp_path))
        positions.absorb(
            positions.prepare(table(spark, "fills", fill)), Load("stream", batch_id)
        )
    assert_rows_equal(positions.read().select("position", "fill_count"), [(4.0, 2)])


def test_start_rejects_existing_table_without_checkpoint(spark, small_dir, tmp_path):
    (tmp_path / "positions").mkdir()
    with pytest.raises(ValueError, match="lost its checkpoint"):
        NetPositions(spark, str(tmp_path)).start(
            stream_table(spark, small_dir, "fills")
        )


def test_late_data_does_not_reopen_positions_closed_by_empty_snapshot(spark, tmp_path):
    positions = CurrentPositions(spark, str(tmp_path))
    snapshots = [
        ("a", "10:00", '"X"=>"1"', 1),
        ("A", "12:00", "", 0),
        ("a", "11:00", '"Y"=>"1"', 0),
    ]
    for batch_id, (account, time_of_day, long_positions, expected_count) in enumerate(
        snapshots
    ):
        row = {
            "account": account,
            "snapshot_time": at(1, time_of_day),
            "long_positions": long_positions,
        }
        batch_df = positions.prepare(table(spark, "position_snapshots", row))
        positions.absorb(batch_df, Load("stream", batch_id))
        assert positions.read().count() == expected_count


def test_running_stream_ingests_new_statement_files(spark, tmp_path):
    inbox_dir = tmp_path / "statements"
    inbox_dir.mkdir()
    reader = BrokerCash(spark, str(tmp_path / "cash"))
    stream_df = stream_inbox(spark, inbox_dir, prefix="broker/")
    query = BrokerCash(spark, reader.path).start(
        stream_df, every=timedelta(milliseconds=100)
    )
    try:
        for file_count, (day, equity) in enumerate(
            [("04", "4"), ("01", "1"), ("05", "n/a")], start=1
        ):
            staging_file = tmp_path / "draft"
            staging_file.write_text(f"RECORD,TOTAL EQUITY\nM,{equity}\n")
            staging_file.rename(inbox_dir / f"A_202403{day}.CSV")
            while reader.read().where(f"file_count = {file_count}").isEmpty():
                query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(reader.read(), [("A", march(4), 4.0, 3, 1)])


def test_empty_statement_is_counted_once_across_crashes_and_restarts(spark, tmp_path):
    inbox_dir = tmp_path / "drop box"
    inbox_dir.mkdir()

    def run_stream():
        stream_df = stream_inbox(spark, inbox_dir, prefix="broker/")
        return BrokerCash(spark, str(tmp_path / "cash")).catch_up(stream_df)

    (inbox_dir / "A+é 1%_20240301.CSV").write_text("RECORD,TOTAL EQUITY\nM,7\n")
    (inbox_dir / "A+é 1%_20240304.CSV").touch()
    assert_rows_equal(run_stream(), [("A+é 1%", march(1), 7.0, 2, 1)])
    (inbox_dir / "A+é 1%_20240305.CSV").touch()
    with stopped_before_commit("accounts"):
        run_stream()
    for _ in range(2):
        assert_rows_equal(run_stream(), [("A+é 1%", march(1), 7.0, 3, 2)])


def test_backfill_batch_does_not_read_stored_trades(spark, tmp_path):
    matches = BackfillMatches(spark, str(tmp_path))

    def ingest_fill(batch_id, feed, price):
        fill_df = table(
            spark, "fills", {"tid": 1, "feed": feed, "last_fill_price": price}
        )
        matches.absorb(matches.prepare(fill_df), Load("stream", batch_id))

    ingest_fill(0, "live", 1.0)
    [data_file] = tmp_path.rglob("*.parquet")
    original_bytes = data_file.read_bytes()
    # Corrupt the file for one batch so that reading it would fail.
    data_file.write_bytes(bytes(len(original_bytes)))
    ingest_fill(1, "backfill", 2.0)
    data_file.write_bytes(original_bytes)
    assert_rows_equal(matches.read(), [(1, 1.0, 2.0, None, None, True)])
    matches.compact()
    assert len(matches.read().inputFiles()) == 1
    assert_rows_equal(matches.read(), [(1, 1.0, 2.0, None, None, True)])
