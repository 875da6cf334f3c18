"""Test position validity spans and point-in-time reports. The inline rows are synthetic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from closebook.jobs.position_store import PositionStore, report_at
from closebook.plans.positions.spans import futures_spans, venue_spans
from closebook.session import run_concurrently
from closebook.sources.books import Books
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import at, make_records, table


def test_earlier_snapshot_shortens_venue_span_even_if_empty(spark):
    snapshots = make_records(
        "account snapshot_time long_positions short_positions",
        ("a", at(1, "16:00"), None, None),
        ("a", at(1, "16:02"), '"X"=>"3"', '"X"=>"-1"'),
        ("a", at(1, "16:02"), '"X"=>"3", "DUST"=>"1e-9"', None),
        ("a", at(1, "18:00"), '"X"=>"5"', None),
        ("A", at(1, "16:02"), None, '"X"=>"1"'),
    )
    assert_rows_equal(
        venue_spans(table(spark, "position_snapshots", *snapshots)).drop(
            "kind", "instrument"
        ),
        [
            ("a", at(1, "16:05:00.000001"), at(1, "16:07:00.000001"), 5.0),
            ("a", at(1, "17:50"), at(1, "18:05:00.000001"), 5.0),
            ("A", at(1, "15:52"), at(1, "16:07:00.000001"), -1.0),
        ],
    )


def test_futures_span_ends_only_when_position_changes(spark):
    trades = [
        (1, None, 2),
        (2, "B", 4),
        (2, "S", 4),
        (3, "B", None),
        (4, "S", 2),
        (5, "S", 1),
    ]
    rows = make_records(
        "fill_time side last_fill_quantity", *((at(d, "09:00"), *t) for d, *t in trades)
    )
    fills = table(spark, "fills", *rows, market="futures", account="A", symbol="F")
    spans = futures_spans(fills).select("valid_from", "valid_to", "position")
    assert_rows_equal(
        spans, [(at(1, "09:00"), at(4, "09:00"), 2.0), (at(5, "09:00"), None, -1.0)]
    )


def test_store_matches_point_in_time_reports(spark, odd_dir, tmp_path):
    books = Books(spark, odd_dir)
    store = PositionStore(spark, str(tmp_path))
    store.rebuild(books)
    span_boundary = (
        store.history().where("kind = 'venue'").agg(F.min("valid_to")).first()[0]
    )

    def compare_positions(as_of):
        positions = store.at(as_of)
        venue_df, report_df = (
            df.groupBy(upper("account"), "instrument").sum("position")
            for df in (
                positions.where("kind = 'venue'"),
                report_at(books, "net_open_positions_report", as_of),
            )
        )
        assert_rows_equal(venue_df, collect_rows(report_df))
        columns = ["account", "instrument", col("position").cast("bigint")]
        settled = collect_rows(
            report_at(books, "futures_positions", as_of).select(columns)
        )
        has_price = positions.instrument.isin(
            [instrument for _, instrument, _ in settled]
        )
        assert_rows_equal(
            positions.where("kind = 'futures'").where(has_price).select(columns),
            settled,
        )
        assert sum("/venue/" in path for path in positions.inputFiles()) <= 2
        return venue_df.count(), len(settled)

    timestamps = [at(14, "16:00"), at(15, "11:58:30"), at(13, "23:55"), span_boundary]
    row_counts = run_concurrently(
        spark, *(partial(compare_positions, as_of) for as_of in timestamps)
    )
    assert all(row_counts[0]) and row_counts[1][1]
