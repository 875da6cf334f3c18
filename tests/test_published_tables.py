"""Test that published catalog tables are complete, join without a shuffle and republish safely."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest

from closebook.jobs.book_tables import (
    BOOK_DAY_KEY,
    BOOK_TABLES,
    compute_fee_rates,
    publish_book_tables,
)
from closebook.sinks.published import PublishedTables
from closebook.sources.books import Books
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import march, make_records, table
from tests.outputs import INJECTED_FAILURE_MESSAGE, inject_failure

JOIN_SQL = f"""SELECT trade_date, count(*) AS pairs, count(tid) AS fills, count(entry_type) AS entries
             FROM {{0}}fills FULL JOIN {{0}}trading_eod USING ({", ".join(BOOK_DAY_KEY)})
             GROUP BY trade_date"""


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def test_published_tables_are_complete_and_join_without_shuffle(
    spark, odd_dir, tmp_path, database, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    published = publish_book_tables(
        Books(spark, odd_dir), str(tmp_path / "it's here"), database
    )
    for name in BOOK_TABLES:
        assert assert_matches_sql(
            spark.sql(f"FROM {database}.{name}"), f"FROM {name}", odd_dir
        )
    assert assert_matches_sql(
        spark.sql(JOIN_SQL.format(f"{database}.")), JOIN_SQL.format(""), odd_dir
    )

    fills = published.fills
    entries = published.trading_eod
    for df in (
        fills.join(entries, list(BOOK_DAY_KEY)),
        compute_fee_rates(fills, entries),
    ):
        assert "Exchange" not in get_physical_plan(df)


def test_republish_replaces_tables_without_deleting_files(spark, tmp_path, database):
    store = PublishedTables(spark, str(tmp_path), database)
    first_version = store.publish({"t": spark.range(5)}, ["id"])["t"]
    for _ in range(2):
        store.publish({"t": spark.range(3)}, ["id"], buckets=2)
    failing_tables = {
        "t": spark.range(9),
        "u": inject_failure(spark.range(9), "id = 7"),
    }
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        store.publish(failing_tables, ["id"], buckets=2)

    assert_rows_equal(spark.table(f"{database}.t"), [(0,), (1,), (2,)])
    assert [
        entry.name for entry in spark.catalog.listTables(database) if entry.namespace
    ] == ["t"]
    assert first_version.count() == 5
    assert any(
        first_version.inputFiles()[0].find(path[5:]) > 0
        for path in store.unused_folders()
    )


def test_new_session_attaches_latest_published_version(spark, tmp_path, database):
    reader = PublishedTables(spark, str(tmp_path), f"{database}_later")
    with pytest.raises(FileNotFoundError):
        reader.attach()
    PublishedTables(spark, str(tmp_path), database).publish(
        {"t": spark.range(4)}, ["id"]
    )
    reader.attach()
    counts = spark.sql(f"SELECT id, count(*) FROM {database}_later.t GROUP BY id")
    assert len(collect_rows(counts)) == 4 and "Exchange" not in get_physical_plan(
        counts
    )


def test_publish_does_not_overwrite_managed_table(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(2).write.saveAsTable(f"{database}.t")
    with pytest.raises(ValueError, match="not a published table"):
        PublishedTables(spark, str(tmp_path), database).publish(
            {"t": spark.range(4)}, ["id"]
        )
    assert spark.table(f"{database}.t").count() == 2


def test_skewed_bucket_is_written_by_multiple_tasks(
    spark, tmp_path, database, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    configure({"spark.sql.shuffle.partitions": "200"})
    ids_df = spark.range(30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    published = PublishedTables(spark, str(tmp_path), database).publish(
        {"t": skewed_df}, ["k"], 16
    )["t"]
    files_per_bucket = Counter(
        re.search(r"_(\d{5})\.", path)[1] for path in published.inputFiles()
    )
    assert sorted(files_per_bucket.values())[-2] == 1 < max(files_per_bucket.values())
    assert published.where("k = 0").count() == 10_000


def test_fee_rates_match_hand_computed_values(spark):
    book = {"trade_date": march(1), "account": "A", "endpoint": "V"}
    fills = make_records(
        "client symbol market side last_fill_quantity last_fill_price",
        ("c", "X", "crypto", "S", 2 * 10**9, 10.0),
        ("c", "X", "futures", "B", -3, 10.0),
        ("c", "X", "crypto", "B", None, 10.0),
        (None, "X", "futures", "B", 1, 7.0),
        **book,
    )
    entries = make_records(
        "symbol entry_type amount",
        ("X", "FEE", -(10**9)),
        ("X", "PNL", 10**9),
        *[("Y", "FEE", 2**63 - 1)] * 2,
        client="c",
        **book,
    )
    rates = compute_fee_rates(
        table(spark, "fills", *fills), table(spark, "trading_eod", *entries)
    )
    assert_rows_equal(
        rates.drop(*book),
        [
            ("c", "X", 3, 2, 50.0, -1.0, 0.02),
            (None, "X", 1, 0, 7.0, 0.0, 0.0),
            ("c", "Y", 0, 2, 0.0, 2**64 / 1e9, None),
        ],
    )
