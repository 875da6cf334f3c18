"""Tests for market reports, using a few synthetic ticks and hand-calculated expected results."""

from __future__ import annotations

import pytest

from closebook.plans.market import curves
from closebook.plans.market.derivative_marks import futures_marks_at, venue_marks_at
from closebook.plans.market.instants import parse_instants
from closebook.plans.market.options import vol_surface
from tests.compare import assert_rows_equal
from tests.made_up import at, march, make_records, table

# On 4 March, 16:00 in Chicago is 22:00 UTC.
FUTURES_TICKS = make_records(
    "feed symbol tick_time price",
    ("settlement", "f", at(4, "21:59:59"), 9),
    ("settlement", "f", at(4, "22:30"), 1),
    ("settlement", "F", at(4, "22:30"), 2),
    ("settlement", "F", at(4, "22:40"), 9),
    ("futures", "F", at(4, "21:00"), 3),
    ("futures", "G", at(4, "22:15"), 0),
    ("futures", "G", at(4, "22:15:01"), 9),
)

VENUE_TICKS = make_records(
    "symbol tick_time price endpoint",
    ("x-perp", at(4, "11:54"), 1),
    ("x-perp", at(4, "12:01"), None),
    ("x-perp", at(4, "12:02:00.000001"), 9),
    ("new", at(4, "12:02"), 0),
    ("new", at(4, "12:02"), -1),
    ("old", at(4, "11:53:59"), 9),
    ("x-perp", at(4, "12:00"), 9, None),
    feed="venue",
    endpoint="V",
)

LISTINGS = make_records(
    "id endpoint symbol symbol_exch instrument_type",
    (1, "V", "OLD", "x-perp", "SWAP"),
    (2, "V", "X", "x-perp", "SWAP"),
    (3, "V", "SPOT", "x-perp", "SPOT"),
    (4, "MERF", "F", None, "FUTURE"),
    (5, "MERF", "G", None, "FUTURE"),
)

QUOTES = make_records(
    "symbol tick_time mark_iv delta strike expiration",
    ("edge", at(4, "11:59"), None, 0.04, 60000, at(7, "00:00")),
    ("edge", at(4, "12:00"), 9, 0.039),
    ("tied", at(4, "11:59:30"), 9),
    ("tied", at(4, "12:00"), 50),
    ("tied", at(4, "12:00"), 50),
    ("stale", at(4, "11:58:59"), 9),
    ("short", at(4, "12:00"), 9, 0.5, 1, at(6, "23:59")),
    ("null", at(4, "12:00"), 9, 0.5, None),
    feed="option",
    delta=0.5,
    strike=1,
    expiration=at(30, "08:00"),
)


def test_vol_surface_keeps_boundary_values_ties_and_duplicates(report):
    surface_df = report("option_vol_surface", price_ticks=QUOTES)
    assert_rows_equal(
        surface_df.select("symbol", "days_to_expiry", "mark_iv"),
        [("edge", 3, None), ("tied", 26, 50.0), ("tied", 26, 50.0)],
    )


def test_venue_mark_window_spans_six_minutes_before_to_two_after(report):
    assert_rows_equal(
        report("venue_marks", price_ticks=VENUE_TICKS, instruments=LISTINGS).drop(
            "tick_time"
        ),
        [
            (at(4, "12:00"), "V", "x-perp", "X", 1.0),
            (at(4, "12:00"), "V", "new", None, 0.0),
        ],
    )


def test_mark_rule_depends_on_fill_endpoint_and_time(report):
    expected = [
        (at(4, "15:54:59"), "MERF", "F", 3.0, "futures"),
        (at(4, "15:55"), "MERF", "F", 2.0, "settlement"),
        (at(4, "16:04:59"), "MERF", "G", None, None),
        (at(4, "16:05"), "MERF", "F", 3.0, "futures"),
        (at(4, "16:05"), "MERF", "G", 0.0, "futures"),
        (at(4, "16:05:01"), "MERF", "F", None, None),
        (at(4, "06:00"), "V", "X", 1.0, "venue"),
    ]
    fills = make_records(
        "fill_time endpoint symbol", *expected * 2, (at(4, "06:00"), "V", "SPOT")
    )
    ticks = FUTURES_TICKS + VENUE_TICKS
    marks_df = report(
        "marks_at_instants", fills=fills, price_ticks=ticks, instruments=LISTINGS
    )
    assert_rows_equal(marks_df.drop("instant", "tick_time"), expected)


def test_computes_marks_and_vol_surface_at_given_instants(spark):
    ticks_df = table(spark, "price_ticks", *FUTURES_TICKS, *VENUE_TICKS, *QUOTES)
    timestamps = [
        "2024-03-04 16:04:59.5",
        "2024-03-04T22:05:00Z",
        "2024-03-04 05:59:30",
    ]
    instants = parse_instants(spark, timestamps)

    assert_rows_equal(
        futures_marks_at(ticks_df, instants).select("mark_time", "symbol", "price"),
        [
            (at(4, "22:04:59.5"), "F", 2.0),
            (at(4, "22:05"), "F", 3.0),
            (at(4, "22:05"), "G", 0.0),
        ],
    )
    venue_marks_df = venue_marks_at(
        ticks_df, table(spark, "instruments", *LISTINGS), instants
    )
    assert_rows_equal(
        venue_marks_df.select("symbol_exch", "price"), [("x-perp", 1.0), ("old", 9.0)]
    )
    surface_df = vol_surface(ticks_df, instants).select("symbol", "mark_iv")
    assert_rows_equal(surface_df, [("edge", None), ("tied", 9.0), ("stale", 9.0)])


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    micros = 1709330400000000
    equivalent_values = [
        "2024-03-01 16:00:00",
        "2024-03-01T22:00:00.000Z",
        micros,
        str(micros),
    ]
    bounds = [1230768000000000, 4102444800000000]
    assert parse_instants(spark, equivalent_values + bounds).micros == (
        bounds[0],
        micros,
        bounds[1],
    )


@pytest.mark.parametrize(
    "value",
    [
        "2024-03-01",
        "2024-02-30 16:00:00",
        "2024-03-01T22:00:00",
        "",
        1709330400,
        4102444800000001,
    ],
)
def test_rejects_malformed_and_out_of_range_instants(spark, value):
    with pytest.raises(ValueError, match="not an instant"):
        parse_instants(spark, [value])


def test_hourly_prices_use_first_valid_tick_without_filling_gaps(report):
    ticks = make_records(
        "symbol tick_time price",
        ("BTC", at(4, "10:00"), 2),
        ("BTC", at(4, "10:00"), 1),
        ("ETH", at(4, "10:01"), 0),
        ("ETH", at(4, "10:02"), 3),
        ("SOL", at(4, "10:59:59"), 4),
        *((symbol, at(4, "11:00"), 9) for symbol in ("BTC", "ETH", "sol")),
        feed="index",
    )
    assert_rows_equal(
        report("aligned_hourly_prices", price_ticks=ticks), [(at(4, "10:00"), 1, 3, 4)]
    )


def test_price_coverage_counts_holding_days_without_valid_tick(report):
    balances = [("wbtc", 1), ("BTC", 1), ("BTC", -1, march(5)), ("DOG", 1), ("ETH", 0)]
    ticks = [
        ("btc", at(4, "23:59"), 1),
        ("BTC", at(5, "00:00"), 0),
        ("ETH", at(1, "00:00"), 1),
    ]
    coverage_df = report(
        "price_coverage",
        eod_balances=make_records(
            "currency balance date_utc", *balances, date_utc=march(4)
        ),
        price_ticks=make_records("symbol tick_time price", *ticks, feed="index"),
        report_rules=make_records(
            "kind name target", ("currency_alias", "WBTC", "BTC")
        ),
    )
    assert_rows_equal(
        coverage_df.drop("first_tick"),
        [
            ("BTC", at(4, "23:59"), 2, 1),
            ("DOG", None, 1, 1),
            ("ETH", at(1, "00:00"), 0, 0),
        ],
    )


def test_top_coins_breaks_rank_ties_by_lowest_mark_id(report):
    ranks = [(n, n) for n in range(1, 10)] + [
        (12, 10),
        (11, 10),
        (13, None),
        (14, 1, "desk"),
    ]
    marks = make_records(
        "mark_id cap_rank source", *ranks, source="aggregator", mark_date=march(4)
    )
    top_coins_df = report(
        "top_coins_by_rank", daily_marks=[m | {"volume": m["mark_id"]} for m in marks]
    )
    assert_rows_equal(
        top_coins_df.select("place", "volume"),
        [*((n, n) for n in range(1, 10)), (10, 11)],
    )


def test_bootstrap_skips_unsolvable_curves_and_raises_on_non_convergence(
    report, monkeypatch
):
    def bootstrap_curve(rate):
        csv_text = f"Type,Maturity Date,Adjusted YTM\nDeposit,2025-03-01,0.05\nBond,2054-03-01,{rate}"
        files = make_records(
            "file_name content", ("curves/US_2024-03-01.csv", csv_text)
        )
        return report("zero_curve_bootstrap", inbox_files=files).collect()

    assert [len(bootstrap_curve(rate)) for rate in (-0.5, 0.9, 1.5)] == [361, 361, 0]
    monkeypatch.setattr(curves, "MAX_NEWTON_STEPS", 2)
    with pytest.raises(Exception, match="did not converge"):
        bootstrap_curve(0.9)
