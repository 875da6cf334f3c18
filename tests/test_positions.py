"""Test position snapshots, listed futures, settlement lookback and scenario risk."""

from __future__ import annotations

from datetime import time, timedelta

import pytest

from closebook.period import Period
from closebook.plans.positions.futures import settled_positions
from closebook.plans.positions.position_file import open_positions
from closebook.plans.positions.risk import scenario_pnl, underlying_rates
from closebook.plans.positions.snapshots import net_open_positions
from closebook.plans.valuation.holdings import Holdings
from tests.compare import assert_rows_equal
from tests.made_up import at, books, create_df, march, make_records, table


def test_uses_earliest_snapshot_in_cutoff_window(spark):
    snapshots = make_records(
        "account snapshot_time long_positions",
        ("a", at(1, "15:54:59.999999"), '"X"=>"1"'),
        ("a", at(1, "15:55"), '"X"=>"2"'),
        ("a", at(1, "15:55"), '"X"=>"2"'),
        ("a", at(1, "16:00"), '"X"=>"8"'),
        ("A", at(1, "16:10"), '"X"=>"16"'),
        ("B", at(1, "16:10:00.000001"), '"X"=>"32"'),
    )
    input_books = books(
        spark, position_snapshots=table(spark, "position_snapshots", *snapshots)
    )
    assert_rows_equal(
        net_open_positions(input_books).select("account", "position"), [("A", 20.0)]
    )
    later_cutoff_df = net_open_positions(input_books, Period((march(1),), time(16, 15)))
    assert_rows_equal(
        later_cutoff_df.select("account", "position"), [("A", 16.0), ("B", 32.0)]
    )


def test_nets_long_and_short_and_joins_latest_unexpired_contract(spark):
    snapshot = {
        "account": "A",
        "exchange": "Venue",
        "snapshot_time": at(1, "16:00"),
        "long_positions": '"X"=>"5", "FLAT"=>"1", "DUST"=>"9e-7", "SMALL"=>"1e-6"',
        "short_positions": '"X"=>"-2", "FLAT"=>"1", "SMALL"=>NULL',
        "short_positions_notional": '"X"=>"20", "SMALL"=>"99"',
        "long_unrealized_pnls": '"X"=>"3"',
        "short_unrealized_pnls": '"X"=>"-1"',
        "mark_prices": '"X"=>"10"',
    }
    listings = make_records(
        "id expiration_time currency_settlement",
        (1, at(9, "00:00"), "OLD"),
        (2, at(1, "16:00"), "BTC"),
        (3, at(1, "15:59"), "EXPIRED"),
        (4, None, "UNDATED"),
    )
    common_fields = {"symbol": "X", "exchange": "venue", "instrument_type": "SWAP"}
    input_books = books(
        spark,
        position_snapshots=table(spark, "position_snapshots", snapshot),
        instruments=table(spark, "instruments", *listings, **common_fields),
    )
    columns = [
        "instrument",
        "position",
        "notional",
        "mark_price",
        "unrealized_pnl",
        "underlying",
    ]
    assert_rows_equal(
        net_open_positions(input_books).select(*columns),
        [("X", 3.0, -20.0, 10.0, 2.0, "BTC"), ("SMALL", 1e-6, 0.0, None, 0.0, None)],
    )


@pytest.fixture
def futures_books(spark):
    """Return books with one settlement on March 8 and report days 0, 6 and 7 days after it."""
    fills = make_records(
        "fill_time side last_fill_quantity last_fill_price",
        (at(1, "09:00"), None, 3, 10),
        (at(8, "16:00"), "S", 1, None),
        (at(8, "16:00:01"), "B", 100, 10),
    )
    closes = make_records("mark_id price", (1, None), (2, 12), (3, 99))
    rule = {"kind": "expiry_override", "name": "H4", "end_date": march(28)}
    settlement_fields = {
        "symbol": "ETHH4",
        "source": "settlement",
        "mark_date": march(8),
    }
    return books(
        spark,
        fills=table(
            spark, "fills", *fills, market="futures", account="F", symbol="ETHH4"
        ),
        daily_marks=table(spark, "daily_marks", *closes, **settlement_fields),
        instruments=table(spark, "instruments", {"id": 1, "symbol": "ETHH4"}),
        report_rules=table(spark, "report_rules", rule),
        eod_balances=table(
            spark, "eod_balances", *({"date_utc": march(n)} for n in (8, 14, 15))
        ),
    )


def test_futures_are_marked_to_settlement_price(futures_books):
    leading_values = (march(8), "F", "ETHH4", "ETH", at(28, "00:00"), at(8, "16:00"))
    assert_rows_equal(
        settled_positions(futures_books),
        [(*leading_values, 2, 12.0, 1200.0, 1500.0, -300.0)],
    )


def test_futures_lookback_is_limited_to_six_days(futures_books):
    result = open_positions(Holdings(futures_books, Period((march(14), march(15)))))
    assert_rows_equal(
        result.futures_days, [(march(14), march(8), 6), (march(15), None, None)]
    )
    assert_rows_equal(
        result.rows.select("report_day", "utc_timestamp", "notional", "unrealized_pnl"),
        [(march(14), at(8, "22:00"), 1200.0, 0.0)],
    )


def test_futures_pnl_is_reported_when_enabled(futures_books):
    result = open_positions(
        Holdings(futures_books, Period((march(8),))), futures_pnl=True
    )
    assert_rows_equal(result.rows.select("unrealized_pnl"), [(-300.0,)])


def test_scenario_pnl_avoids_lookahead_and_counts_unpriced_days(spark):
    prices = {1: 100.0, 2: 110.0, 3: 99.0, 4: 0.0, 6: 50.0, 7: 500.0}
    closes = [(march(day), "BTC", price) for day, price in prices.items()]
    positions = create_df(
        spark,
        "report_day date, account string, underlying string, notional double",
        (march(6), "long", "BTC", 600.0),
        (march(6), "long", "BTC", 400.0),
        (march(6), "unpriced", "DOGE", 5.0),
        (march(6), "unknown", None, 5.0),
        (march(2), "short", "BTC", -10.0),
        (march(1), "too early", "BTC", 1.0),
    )
    marks = create_df(spark, "mark_date date, currency string, mark double", *closes)
    assert_rows_equal(
        scenario_pnl(positions, marks),
        [
            (march(6), "long", 3, -100.0, -100.0, 100.0),
            (march(6), "unpriced", 3, 0.0, 0.0, 0.0),
            (march(2), "short", 1, -1.0, -1.0, -1.0),
        ],
    )


def test_underlying_rates_cover_two_days_up_to_cutoff_inclusive(spark):
    cutoff = at(11, "21:00")
    epsilon = timedelta(microseconds=1)
    start = cutoff - timedelta(days=2)
    ticks = make_records(
        "tick_time price",
        (start - epsilon, 1),
        (start, 2),
        (cutoff, 3),
        (cutoff + epsilon, 4),
    )
    rates = underlying_rates(
        create_df(
            spark,
            "report_day date, underlying string",
            (march(11), "BTC"),
            (march(11), "BTC"),
        ),
        table(spark, "price_ticks", *ticks, symbol="BTC", feed="index"),
    )
    assert_rows_equal(
        rates.select("bucket_start", "max_price"), [(start, 2.0), (cutoff, 3.0)]
    )
