"""Tests for reports on fills and end-of-day entries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from closebook.period import Period
from closebook.plans.trading import fills as fill_plans
from closebook.plans.trading.clients import reportable_positions
from closebook.plans.trading.eod import client_eod_extract, extract_balances
from closebook.plans.trading.pnl import unexplained_moves
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.made_up import at, books, march, make_records, table

NANO = 10**9


def test_flat_position_has_notional_but_zero_average_price(spark):
    rows = make_records(
        "client side last_fill_quantity last_fill_price",
        ("flat", "B", 2**63 - 1, 1),
        ("flat", "B", 2**63 - 1, 1),
        ("flat", "S", 2**63 - 1, 1),
        ("flat", "S", 2**63 - 1, None),
        ("short", "S", 2 * NANO, 10),
        ("short", "B", None, 10),
        (None, "B", NANO, 10),
    )
    summary_df = fill_plans.summarize_fills(
        table(spark, "fills", *rows, market="crypto"), "client"
    )
    assert_rows_equal(
        summary_df.select("client", "quantity", "notional", "average_price"),
        [("flat", 0.0, 2**63 / NANO, 0.0), ("short", -2.0, -20.0, 10.0)],
    )


def test_only_active_trading_clients_in_known_accounts_are_reported(spark):
    positions = make_records(
        "client account",
        *(("CC_T1", account) for account in ("traded", "in ledger", "extra", "stale")),
        ("CC_T2", "traded"),
        ("CCXT3", "traded"),
    )
    fill_rows = [("CC_T1", "other"), ("CCXT3", "traded"), ("CC_T2", "stale", "futures")]
    fills = make_records("client account market", *fill_rows)
    defaults = {"trade_date": march(1)}
    sources = books(
        spark,
        trading_eod=table(
            spark, "trading_eod", *positions, **defaults, entry_type="BALANCE", amount=1
        ),
        fills=table(spark, "fills", *fills, **defaults, market="crypto"),
        eod_balances=table(
            spark, "eod_balances", {"account": "in ledger", "date_utc": march(1)}
        ),
        report_rules=table(
            spark, "report_rules", {"kind": "extra_account", "name": "extra"}
        ),
    )
    expected = [("CC_T1", account) for account in ("traded", "in ledger", "extra")]
    assert_rows_equal(
        reportable_positions(sources).select("client", "account"), expected
    )


def test_one_nano_balance_change_without_fill_is_unexplained(spark):
    position_key = {"client": "C", "endpoint": "X", "account": "A", "symbol": "BTCUSD"}
    entries = make_records(
        "trade_date amount product",
        (march(1), 0),
        (march(2), 5 * NANO),
        (march(2), -777, "USD"),
        (march(3), 5 * NANO + 1),
        (march(5), 9 * NANO),
    )
    trade = {
        "tid": 1,
        "market": "crypto",
        "trade_date": march(2),
        "last_fill_quantity": 5 * NANO,
    }
    instrument = {"id": 1, "endpoint": "X", "symbol": "BTCUSD", "symbol_root": "BTC"}
    entry_defaults = {"entry_type": "BALANCE", "product": "BTC"}
    sources = books(
        spark,
        trading_eod=table(
            spark, "trading_eod", *entries, **position_key, **entry_defaults
        ),
        fills=table(
            spark,
            "fills",
            {"feed": "live"},
            {"feed": "backfill"},
            **position_key,
            **trade,
        ),
        instruments=table(spark, "instruments", instrument),
    )
    breaks_df = unexplained_moves(sources).select("trade_date", "unexplained")
    assert collect_rows(breaks_df) == [(march(3), 1e-9)]


def test_extract_balances_filters_by_dates_and_client_list(spark):
    rows = [(march(day), client) for day in (1, 2, 3) for client in ("O'Neil", "other")]
    balances = make_records("trade_date client", *rows)
    entries_df = table(
        spark, "trading_eod", *balances, account="A", entry_type="BALANCE"
    )
    result_df = extract_balances(
        entries_df, ["O'Neil", "O'Neil"], ["A"], Period((march(1), march(3)))
    )
    assert collect_rows(result_df.select("trade_date", "client")) == [rows[4], rows[0]]
    assert extract_balances(entries_df, [], ["A"]).isEmpty()


def test_eod_extract_is_sorted_by_date_descending(spark, small_dir):
    rows = client_eod_extract(spark, small_dir).collect()
    sort_keys = [
        (-row.trade_date.toordinal(), row.client, row.symbol, row.product)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_approx_counts_are_close_to_exact_counts(spark, odd_dir):
    exact_counts = connect_duckdb(odd_dir).sql(
        """SELECT endpoint, coalesce(trade_date::VARCHAR, 'all'), count(*), count(DISTINCT tid),
                  count(DISTINCT account)
           FROM fills GROUP BY endpoint, ROLLUP (trade_date) ORDER BY 1, 2"""
    )
    approx_counts = sorted(collect_rows(fill_plans.approx_trade_counts(spark, odd_dir)))
    for approx_row, exact_row in zip(
        approx_counts, exact_counts.fetchall(), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_counts_stay_accurate_at_high_cardinality(spark):
    fills_df = spark.range(900_000).selectExpr(
        "'X' AS endpoint",
        "date_add(DATE '2024-03-01', int(id % 7)) AS trade_date",
        "id % 300000 AS tid",
        "string(id % 50000) AS account",
    )
    total_row = (
        fill_plans.estimate_trade_counts(fills_df).where(col("period") == "all").first()
    )
    assert total_row[2:] == pytest.approx((900_000, 300_000, 50_000), rel=0.03)


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_dir
):
    groups = connect_duckdb(odd_dir).sql(
        """SELECT feed, endpoint, list((epoch_us(insert_time) - epoch_us(fill_time)) / 1e6)
           FROM fills GROUP BY ALL"""
    )
    delays_by_group = {
        (feed, endpoint): np.array(delays)
        for feed, endpoint, delays in groups.fetchall()
    }
    rows = collect_rows(fill_plans.approx_booking_delays(spark, odd_dir))
    assert len(rows) == len(delays_by_group)
    for feed, endpoint, count, max_delay, *quantiles in rows:
        delays = delays_by_group[feed, endpoint]
        assert (count, max_delay) == (len(delays), delays.max())
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert delay in delays
            assert (delays < delay).mean() <= probability + 0.005
            assert (delays <= delay).mean() >= probability - 0.005


def test_booking_latency_uses_wall_clock_time_across_dst_change(spark):
    rows = make_records(
        "feed fill_time insert_time",
        ("live", at(10, "01:59:59.5"), at(10, "03:00")),
        ("backfill", at(1, "12:00"), at(1, "11:59:59")),
    )
    delays_df = fill_plans.compute_booking_latency(table(spark, "fills", *rows)).select(
        "feed", "p50_delay"
    )
    assert_rows_equal(delays_df, [("live", 3600.5), ("backfill", -1.0)])
