"""Test that report and table sinks preserve values and tolerate reruns and interrupted writes."""

from __future__ import annotations

from datetime import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.operators.days import Calendar
from closebook.period import ALL_DAYS, Period
from closebook.sinks.reports import Report, ReportFolder
from closebook.sinks.tables import AppendTable, Load, VersionedTable
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import at, create_df, march
from tests.outputs import (
    INJECTED_FAILURE_MESSAGE,
    read_all_reports,
    read_csv_rows,
    inject_failure,
    stopped_before_commit,
)

REPORT = Report("numbers")
REPORT_BY_CUT = Report("positions", by_cut=True)
SCHEMA = "d date, k int, v bigint"


def folder(spark, path, *days, cut=time(16)):
    return ReportFolder(spark, str(path), Calendar(tuple(map(march, days))), cut)


def rows(spark, *values):
    return create_df(
        spark, SCHEMA, *((march(day), key, value) for day, key, value in values)
    )


def summed(both):
    return both.groupBy("k").agg(F.max("d").alias("d"), F.sum("v").alias("v"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [" pad ", "", None, "null", "\\N", "é😀", "#x"]
    names += ['q"q', '""', "a,b", "l\nl", "c\r\nr\r", "\\"]
    values = [
        (
            march(10),
            n,
            name,
            0.1 + n / 3e17,
            Decimal("1e-9") * n,
            at(10, "02:30:00.000001"),
        )
        for n, name in enumerate(names)
    ] + [(march(10), 99, None, None, None, None)]
    schema = (
        "d date, n int, name string, x double, money decimal(38,9), t timestamp_ntz"
    )
    result = folder(spark, tmp_path, 10).publish(
        REPORT_BY_CUT, create_df(spark, schema, *values)
    )
    assert collect_rows(result.orderBy("n")) == values


def test_read_rejects_mismatched_column_order(spark, tmp_path):
    reports = folder(spark, tmp_path, 1)
    reports.write(REPORT, rows(spark, (1, 1, 2)).select("d", "v", "k"))
    with pytest.raises(Exception, match="header does not conform"):
        reports.read(REPORT, SCHEMA).collect()


def test_partitions_are_named_by_utc_cutoff_timestamp(spark, tmp_path):
    two_days_df = rows(spark, (9, 1, 1), (10, 2, 2))
    folder(spark, tmp_path, 9, 10).write(REPORT_BY_CUT, two_days_df)
    evening_df = folder(spark, tmp_path, 9, cut=time(20, 30)).publish(
        REPORT_BY_CUT, two_days_df
    )
    assert sorted(read_all_reports(tmp_path)) == [
        "positions/cut_utc=2024-03-09_220000",
        "positions/cut_utc=2024-03-10_023000",
        "positions/cut_utc=2024-03-10_210000",
    ]
    assert_rows_equal(evening_df, [(march(9), 1, 1)])
    for period, days in ((ALL_DAYS, (9, 10)), (Period(cut=time(20, 30)), (9,))):
        reports = ReportFolder.holding(spark, str(tmp_path), REPORT_BY_CUT, period)
        assert reports.calendar.days == tuple(map(march, days))


def test_rerun_overwrites_only_its_partitions_even_with_no_rows(spark, tmp_path):
    folder(spark, tmp_path, 1, 2, 3).write(
        REPORT, rows(spark, (1, 1, 1), (2, 2, 2), (3, 3, 3))
    )
    folder(spark, tmp_path, 2, 3).write(REPORT, rows(spark, (1, 7, 7), (2, 8, 8)))
    all_days_df = folder(spark, tmp_path, 1, 2, 3).read(REPORT, SCHEMA)
    assert_rows_equal(all_days_df, [(march(1), 1, 1), (march(2), 8, 8)])
    [header_only_file] = tmp_path.glob("numbers/day=2024-03-03/*.csv")
    assert header_only_file.read_text() == "d,k,v\n"


def test_failed_write_leaves_report_unchanged(spark, tmp_path):
    reports = folder(spark, tmp_path, 1, 2)
    reports.write(REPORT, rows(spark, (1, 1, 1), (2, 2, 2)))
    before = read_all_reports(tmp_path)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        reports.write(
            REPORT, inject_failure(rows(spark, (1, 7, 7), (2, 8, 8)), "k = 8")
        )
    assert read_all_reports(tmp_path) == before


def test_sort_order_is_preserved_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    unsorted_df = spark.range(2000).select(
        lit(march(1)).alias("d"), F.hash("id").alias("k")
    )
    reports = folder(spark, tmp_path, 1)
    report = Report("sorted", order=lambda: [-col("k")])
    reports.write(report, unsorted_df)
    keys = [int(row["k"]) for row in read_csv_rows(reports.day_path(report, march(1)))]
    assert len(list(tmp_path.rglob("*.csv"))) > 1
    assert len(keys) == 2000 and keys == sorted(keys, reverse=True)


def test_append_table_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, "d")
    assert table.read().isEmpty()
    table.append("007", rows(spark, (1, 1, 1), (1, 1, 1)))
    second_batch = rows(spark, (1, 2, 0), (2, 3, 0)).select("k", "d")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.append("a/b", inject_failure(second_batch, "k = 3"))
    for _ in range(2):
        table.append("a/b", second_batch)
    appended_rows = [(march(1), 2, None), (march(2), 3, None)]
    assert_rows_equal(
        table.read(), [(march(1), 1, 1), (march(1), 1, 1), *appended_rows]
    )
    assert_rows_equal(table.read(without_load="007"), appended_rows)
    with pytest.raises(ValueError, match="surplus"):
        table.append("third", second_batch.withColumn("surplus", lit(1)))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "d")
    table.merge(
        rows(spark, (1, 1, 1), (2, 2, 2), (3, 3, 3)), ["k"], summed, Load("first")
    )
    unaffected_files = table.read(Calendar((march(2),))).inputFiles()
    table.merge(rows(spark, (3, 1, 10)), ["k"], summed, Load("second"))
    assert_rows_equal(
        table.read(), [(march(3), 1, 11), (march(2), 2, 2), (march(3), 3, 3)]
    )
    assert table.read(Calendar((march(1), march(2)))).inputFiles() == unaffected_files
    assert [path[-10:] for path in table.unused_folders()] == [
        "2024-03-01",
        "2024-03-03",
    ]


@pytest.mark.parametrize("day_column", ["d", None])
def test_merge_into_large_table_combines_only_batch_keys(spark, tmp_path, day_column):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, day_column)
    large_df = spark.range(100_000).selectExpr(
        "DATE '2024-03-01' AS d", "int(id) AS k", "1L AS v"
    )
    table.replace(large_df)

    def sum_and_negate(both):
        return summed(both).withColumn("v", -col("v"))

    table.merge(large_df.limit(10), ["k"], sum_and_negate, Load("ten"))
    assert_rows_equal(table.read().groupBy("v").count(), [(1, 99_990), (-2, 10)])


def test_versioned_append_writes_each_load_exactly_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    batch = rows(spark, (1, 1, 1))
    for batch_id in (*range(64), 63):
        table.append(batch, Load("feed", batch_id))
    assert (
        table.read().count() == spark.read.parquet(str(tmp_path / "data")).count() == 64
    )

    table.replace(summed(table.read()))
    table.append(batch, Load("feed", 63))
    assert_rows_equal(table.read(), [(march(1), 1, 64)])


@pytest.mark.parametrize("day_column", ["d", None])
def test_interrupted_merge_keeps_previous_version_and_retry_applies_once(
    spark, tmp_path, day_column
):
    def open_table():
        return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, day_column)

    batch = rows(spark, (1, 1, 5))
    open_table().merge(batch, ["k"], summed, Load("feed", 0))
    with stopped_before_commit("table"):
        open_table().merge(batch, ["k"], summed, Load("feed", 1))
    assert_rows_equal(open_table().read(), [(march(1), 1, 5)])
    for batch_id in (1, 1, 0):
        open_table().merge(batch, ["k"], summed, Load("feed", batch_id))
    assert_rows_equal(open_table().read(), [(march(1), 1, 10)])
    assert len(open_table().unused_folders()) == 2


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )

    def commit_conflicting_write(both):
        first_writer.replace(rows(spark, (1, 1, 1)))
        return both

    with pytest.raises(FileExistsError):
        second_writer.merge(
            rows(spark, (2, 2, 2)), ["k"], commit_conflicting_write, Load("late")
        )
    assert_rows_equal(second_writer.read(), [(march(1), 1, 1)])


def test_rejects_null_partition_date(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "d")
    with pytest.raises(Exception, match="d must not be null"):
        table.replace(create_df(spark, SCHEMA, (None, 1, 1)))
    assert table.read().isEmpty()
