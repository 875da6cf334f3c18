"""Test plan properties needed on a large cluster: skew handling, broadcast limits and pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from closebook.operators.asof import asof_join
from closebook.operators.days import Calendar
from closebook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_lookup,
    keep_listed,
    lookup,
)
from closebook.operators.keyed import missing_rows
from closebook.operators.picks import keep_latest, top_per_key
from closebook.operators.reshape import sort_with_balanced_ties
from closebook.period import Period
from closebook.plans.feeds.balances import PollWindow, balances_at
from closebook.plans.positions.futures import aggregate_daily_trades
from closebook.plans.positions.snapshots import net_open_positions
from closebook.plans.trading.clients import reportable_positions
from closebook.plans.valuation import reconciliation
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import book_entries
from closebook.plans.valuation.marks import mark_table
from closebook.session import stage
from closebook.sources.books import Books
from tests.compare import get_physical_plan
from tests.made_up import march

ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return data with a third of its rows on one key and timestamp; lower AQE thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS k",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, 0, int(if(id % 3 = 0, 0, id))) AS t",
        "sha2(string(id), 256) AS payload",
    )


def largest_task_share(df):
    all_columns_hash = F.max(F.hash(*df.columns))
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), all_columns_hash).collect()
    )
    return max(size for _, size, _ in partition_sizes) / ROWS


def test_lookup_against_aggregate_splits_hot_key(skewed):
    totals = skewed.groupBy("k").agg(count("*").alias("n"))
    assert largest_task_share(skewed.join(totals, "k")) > 0.33
    assert largest_task_share(lookup(skewed, totals, ["k"], "inner")) < 0.1
    assert largest_task_share(keep_listed(skewed, skewed, ["k"])) < 0.1


def test_keep_latest_spreads_skewed_snapshot_across_tasks(skewed):
    assert (
        largest_task_share(keep_latest(skewed.withColumn("t", lit(1)), ["k"], "t"))
        < 0.1
    )


def test_asof_join_salts_skewed_timestamp(skewed):
    quotes = skewed.selectExpr("k", "t AS qt", "1.0 AS v")
    unsalted = asof_join(skewed, quotes, ["k"], "t", "qt", "v", rows_per_task=ROWS)
    assert largest_task_share(unsalted) > 0.33
    salted = asof_join(skewed, quotes, ["k"], "t", "qt", "v", rows_per_task=1000)
    assert largest_task_share(salted) < 0.12


def test_task_retry_does_not_drop_or_duplicate_salted_rows(spark, skewed):
    quotes = skewed.selectExpr("k", "t AS qt", "1.0 AS v")
    salted = asof_join(skewed, quotes, ["k"], "t", "qt", "v", rows_per_task=1000)
    first_run_rows = sorted(salted.collect())

    # Unregister one map output of the last shuffle to simulate executor loss.
    tracker = spark._jsc.sc().env().mapOutputTracker()
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    last_shuffle_id = max(shuffles)
    lost_map_status = shuffles[last_shuffle_id].mapStatuses()[0]
    tracker.unregisterMapOutput(last_shuffle_id, 0, lost_map_status.location())

    assert sorted(salted.collect()) == first_run_rows
    assert shuffles[last_shuffle_id].mapStatuses()[0].mapId() != lost_map_status.mapId()


def test_sort_spreads_ties_across_partitions(skewed):
    assert largest_task_share(sort_with_balanced_ties(skewed, "k").checkpoint()) < 0.1


def test_top_per_key_limits_rows_before_shuffle(skewed):
    plan = get_physical_plan(top_per_key(skewed, ["k"], ["t"], 3, "place"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_broadcast_hint_respects_size_limit(spark, small_dir, configure):
    books = Books(spark, small_dir)

    def build_plan():
        return get_physical_plan(
            broadcast_lookup(books.eod_balances, mark_table(books), ["currency"])
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" not in build_plan()
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert "Broadcast" not in build_plan()


def test_missing_rows_pushes_down_batch_id_range(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    batch = spark.range(500, 600).toDF("tid")
    plan = get_physical_plan(
        missing_rows(Books(spark, small_dir).fills, batch, ["tid"])
    )
    assert "GreaterThanOrEqual(tid,500)" in plan and "LessThanOrEqual(tid,599)" in plan


def test_unselected_map_columns_are_pruned(spark, small_dir):
    positions = net_open_positions(Books(spark, small_dir)).select(
        "instrument", "position"
    )
    assert not re.search(
        "mark_prices|unrealized_pnls|_notional", get_physical_plan(positions)
    )


def recent_futures_trading(books, period):
    daily_trades = aggregate_daily_trades(books.fills, per_trade_date=True)
    return daily_trades.where(col("trade_date") >= min(period.days))


def venue_balances(books, period):
    return balances_at(
        books.balance_feeds, Calendar(period.days), PollWindow.at_cut(period.cut)
    )


@pytest.mark.parametrize(
    "plan, tables",
    [
        (book_entries, {"eod_balances": "In(date_utc"}),
        (
            net_open_positions,
            {"position_snapshots": "GreaterThanOrEqual(snapshot_time"},
        ),
        (
            reportable_positions,
            {"trading_eod": "In(trade_date", "fills": "In(trade_date"},
        ),
        (recent_futures_trading, {"fills": "GreaterThanOrEqual(trade_date"}),
        (venue_balances, {"balance_feeds": "LessThan(as_of"}),
        (reportable_positions, {"eod_balances": "In(date_utc"}),
    ],
)
def test_date_filters_are_pushed_down_to_every_scan(
    spark, small_dir, configure, plan, tables
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    lines = get_physical_plan(
        plan(Books(spark, small_dir), Period((march(3), march(4))))
    ).splitlines()
    for table_name, pushed_filter in tables.items():
        scans = [line for line in lines if f"/{table_name}.parquet" in line]
        assert scans and all(pushed_filter in scan for scan in scans)


def find_table_scans(table_name, df):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "plan, feed_scans",
    [
        (reconciliation.classify_ledger, 0),
        (reconciliation.unmatched_entries, 0),
        (reconciliation.view_buckets, 2),
        (reconciliation.feed_breaks, 2),
    ],
)
def test_reconciliation_scans_ledger_once_and_feed_amounts_at_most_twice(
    spark, small_dir, configure, plan, feed_scans
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    df = plan(Holdings(Books(spark, small_dir)))
    assert len(find_table_scans("eod_balances", df)) == 1
    assert (
        sum("amount" in scan for scan in find_table_scans("balance_feeds", df))
        == feed_scans
    )


def test_result_staged_by_day_supports_partition_pruning(spark, small_dir):
    staged = stage(Books(spark, small_dir).trading_eod, "trade_date")
    plan = get_physical_plan(
        staged.where(Period((march(3), march(4))).includes("trade_date"))
    )
    assert re.search(r"PartitionFilters: \[trade_date#\d+ IN", plan)
