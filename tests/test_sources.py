"""Tests for JDBC sources, ad hoc SQL, the catalog and the shared directory."""

from __future__ import annotations

import uuid
from decimal import Decimal
from types import SimpleNamespace

import pytest
from closebook.operators.conform import TableRules, conform
from closebook.session import new_run_dir, get_shared_dir
from closebook.sources import adhoc, catalog
from closebook.sources.books import Books, table_path
from closebook.sources.keys import TableRegistry
from closebook.sources.stores import Store
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import at, books, create_df, march, make_records, table

TRADE_SCHEMA = (
    "TID bigint, BOOKED date, SEEN timestamp_ntz, AMOUNT decimal(31,9), NOTE string"
)
TRADES = [
    (
        n or None,
        march(n % 3 + 9),
        at(n % 3 + 9, "02:30:00.000001"),
        Decimal("1e-9") * n,
        f"é {n}",
    )
    for n in range(12)
]


@pytest.fixture(scope="module")
def store(spark):
    """Create an in-memory Derby database in Spark's JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    create_df(spark, TRADE_SCHEMA, *TRADES).write.jdbc(url, "trades")
    return Store(spark, {"url": url})


@pytest.mark.parametrize("split_by", ["tid", "booked", "seen"])
def test_partitioned_jdbc_read_returns_all_rows(store, split_by):
    trades_df = store.table("trades", split_by, connections=2)
    assert trades_df.rdd.getNumPartitions() == 2
    assert_rows_equal(trades_df, TRADES)


def test_partitioned_jdbc_query_handles_empty_result(store):
    assert store.query("SELECT * FROM trades WHERE tid < 0", "tid").isEmpty()


def test_extract_command_reads_configured_store(store, tmp_path, configure, run):
    configure({"spark.closebook.store.trading.url": store.options["url"]})
    assert "2024-03-11" in run("extract trading trades --time-column seen --out {out}")
    assert (tmp_path / "trades.parquet/day=2024-03-11").is_dir()


def test_credentials_load_from_settings_and_repr_hides_password(
    spark, configure, monkeypatch
):
    # The URL, user and password are dummy values.
    options = {
        "url": "jdbc:x://nowhere",
        "user": "nobody",
        "passwordVariable": "OPS_PASSWORD",
    }
    monkeypatch.setenv("OPS_PASSWORD", "not-a-password")
    configure(
        {f"spark.closebook.store.ops.{key}": value for key, value in options.items()}
    )
    ops_store = Store.from_settings(spark, "ops")
    assert ops_store.options == {
        "url": options["url"],
        "user": "nobody",
        "password": "not-a-password",
    }
    assert "not-a-password" not in repr(ops_store)
    with pytest.raises(KeyError, match="spark.closebook.store.risk.url"):
        Store.from_settings(spark, "risk")


def test_sql_parameters_are_bound_not_interpolated(spark):
    sql_injection = "x') OR true --"
    rows = make_records("client symbol", (sql_injection, "btc"), ("other", "eth"))
    sources = books(spark, fills=table(spark, "fills", *rows, trade_date=march(2)))
    sql = """SELECT client, symbol FROM Fills
             WHERE trade_date > :day AND array_contains(:names, client)"""
    result_df = adhoc.run_sql(
        sources, sql, day=march(1), names=(sql_injection, "nobody")
    )
    record = {"client": sql_injection, "symbol": "btc"}
    assert adhoc.collect_as_list(result_df) == (
        ["client", "symbol"],
        [[sql_injection, "btc"]],
    )
    assert adhoc.collect_as_dict(result_df) == {0: record}
    assert adhoc.collect_as_dict(result_df, "symbol") == {"btc": record}
    assert adhoc.collect_as_dict(result_df, ["symbol", "client"]) == {
        ("btc", sql_injection): record
    }
    assert adhoc.collect_by_instrument(result_df) == {"BTC": record}
    assert adhoc.run_sql(sources, sql, day=march(1), names=[]).isEmpty()


def test_collect_raises_instead_of_truncating_above_max_rows(spark):
    assert len(adhoc.collect_as_list(spark.range(3), max_rows=3)[1]) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        adhoc.collect_as_list(spark.range(4), max_rows=3)


def test_freshness_handles_empty_table(spark):
    sources = books(
        spark,
        fills=table(spark, "fills", {"trade_date": march(1)}),
        balance_feeds=table(
            spark, "balance_feeds", {"as_of": at(3, "23:59")}, {"as_of": None}
        ),
    )
    time_columns = {
        "fills": "trade_date",
        "balance_feeds": "as_of",
        "price_ticks": "tick_time",
    }
    expected = [
        ("fills", march(1), 2),
        ("balance_feeds", march(3), 0),
        ("price_ticks", None, None),
    ]
    assert_rows_equal(catalog.freshness(sources, time_columns), expected)


def test_freshness_reads_only_latest_non_empty_partition(spark, tmp_path):
    fills_df = table(
        spark, "fills", *make_records("tid trade_date", (1, march(1)), (2, march(2)))
    )
    fills_df.write.partitionBy("trade_date").parquet(table_path(tmp_path, "fills"))
    (tmp_path / "fills.parquet/trade_date=2024-03-03").mkdir()
    # Corrupt the older partition so that reading it would fail.
    for path in tmp_path.glob("fills.parquet/*03-01/*.parquet"):
        path.write_text("not Parquet")
    freshness_df = catalog.freshness(
        Books(spark, str(tmp_path)), {"fills": "trade_date"}
    )
    assert_rows_equal(freshness_df, [("fills", march(2), 0)])


def test_keyed_writes_use_primary_key_unless_overridden(spark):
    def make_df(*rows):
        return create_df(spark, "a int, b int, v int", *rows)

    registry = TableRegistry()
    registry.register("t", make_df((1, 1, 10), (1, 2, 20)), ["a", "b"])
    target = registry["t"]
    changes_df = make_df((1, 2, 21), (1, 3, 30))

    assert target.primary_key == ("a", "b")
    assert_rows_equal(
        target.insert_missing(changes_df), [(1, 1, 10), (1, 2, 20), (1, 3, 30)]
    )
    assert_rows_equal(target.update(changes_df), [(1, 1, 10, False), (1, 2, 21, True)])
    assert_rows_equal(target.delete(changes_df), [(1, 1, 10)])
    assert_rows_equal(target.count(changes_df), [(1, 2, 1, 1), (1, 3, 1, 0)])
    assert_rows_equal(target.count(changes_df, keys=["a"]), [(1, 2, 2)])
    with pytest.raises(KeyError, match="no table 'other'"):
        registry["other"]
    with pytest.raises(ValueError, match="must be some of its columns"):
        registry.register("t", make_df(), ["c"])


def test_key_audit_distinguishes_null_from_empty_and_duplicates_from_conflicts(spark):
    rows = [
        ("a", "x", None),
        ("a", None, "x"),
        (None, "y"),
        (None, "y"),
        ("",),
        ("A",),
        ("a ",),
    ]
    registry = TableRegistry()
    registry.register(
        "t", create_df(spark, "k string, v string, w string", *rows), ["k"]
    )
    registry.register("empty", create_df(spark, "k int"), ["k"])
    assert_rows_equal(
        registry.audit(), [("t", ["k"], 7, 2, 5, 2, 1), ("empty", ["k"], 0, 0, 0, 0, 0)]
    )


def test_describes_tables_in_catalog_database(spark):
    spark.sql("CREATE DATABASE described")
    notes_df = create_df(
        spark, "note string, n int", ("é😀", 1), ("", None), (None, None)
    )
    notes_df.write.saveAsTable("described.notes")
    assert_rows_equal(
        catalog.describe_tables(catalog.read_catalog_tables(spark, "described")),
        [("notes", "note", 1, "string", 1, 2), ("notes", "n", 2, "int", 2, None)],
    )


def test_validation_rules_are_derived_from_table_schema(spark):
    spark.sql("CREATE TABLE target (code VARCHAR(2), n TINYINT) USING parquet")
    rules = TableRules.from_schema(spark.table("target").schema)
    raw_df = create_df(
        spark, "code string, n string", ("ab", "1"), ("abc", "1"), ("a", "999")
    )
    assert_rows_equal(
        conform(raw_df, rules).select("error"), [(None,), ("code",), ("n",)]
    )


def test_date_partitioned_tables_match_unpartitioned_tables(spark, small_dir, tmp_path):
    unpartitioned = Books(spark, small_dir)
    partitioned = Books(spark, str(tmp_path))
    unpartitioned.eod_balances.write.partitionBy("date_utc").parquet(
        table_path(tmp_path, "eod_balances")
    )
    ticks_df = unpartitioned.price_ticks.selectExpr("*", "date(tick_time) AS day")
    ticks_df.write.partitionBy("day").parquet(table_path(tmp_path, "price_ticks"))
    assert_rows_equal(
        partitioned.eod_balances, collect_rows(unpartitioned.eod_balances)
    )
    assert_rows_equal(partitioned.price_ticks, collect_rows(unpartitioned.price_ticks))


def test_books_rejects_unknown_and_unavailable_tables(spark):
    with pytest.raises(ValueError, match="fils"):
        Books(spark, fils=spark.range(1))
    assert not hasattr(Books(spark), "fills")


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_run_dirs_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_run_dir(cluster_session, "job").startswith(
        "hdfs:///shared/closebook/job-"
    )
    assert new_run_dir(cluster_session, "job") != new_run_dir(cluster_session, "job")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_shared_dir_falls_back_to_env_var_or_warehouse_in_local_mode(monkeypatch):
    local_session = make_stub_session(
        "local[2]", {"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    monkeypatch.delenv("CLOSEBOOK_LOCAL_DIR", raising=False)
    assert get_shared_dir(local_session) == "file:/warehouse"
    monkeypatch.setenv("CLOSEBOOK_LOCAL_DIR", "/scratch")
    assert get_shared_dir(local_session) == "/scratch"
