"""Tests for market data, comparing fitted results with Python reference implementations."""

from __future__ import annotations

import calendar
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from closebook.plans.inbox.curve_points import curve_points_load
from closebook.plans.market import options, rates
from closebook.plans.market.curves import zero_curve_bootstrap, zero_curves
from closebook.plans.market.derivative_marks import futures_marks_at
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.made_up import at, create_df, march, make_records, table

POINT_SCHEMA = (
    "curve string, anchor_date date, maturity_date date, point_type string, rate double"
)


def months_before(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def curve_by_bisection(anchor_date, points):
    """Return a curve's 361 monthly zero rates, solving each node by bisection on its full price."""
    node_times, node_rates = [], []
    for maturity, point_type, rate in sorted(points):
        payment_dates = [
            months_before(maturity, 6 * n)
            for n in range(200 if point_type == "Bond" else 1)
        ]
        times = np.array(
            sorted(
                (day - anchor_date).days / 360
                for day in payment_dates
                if day > anchor_date
            )
        )
        cash_flows = rate * np.diff(times, prepend=0) + (times == times[-1])
        low, high = -3.0, 3.0
        for _ in range(70):
            mid = (low + high) / 2
            price = cash_flows @ np.exp(
                -np.interp(times, [*node_times, times[-1]], [*node_rates, mid]) * times
            )
            low, high = (mid, high) if price > 1 else (low, mid)
        assert price == pytest.approx(1, abs=1e-10)
        node_times.append(times[-1])
        node_rates.append(mid)

    forward_rate = node_rates[-1] + (
        node_times[-1]
        * (node_rates[-1] - node_rates[-2])
        / (node_times[-1] - node_times[-2])
        if len(node_times) > 1
        else 0
    )

    def get_zero_rate(t):
        if t <= node_times[-1]:
            return np.interp(t, node_times, node_rates)
        return (
            node_rates[-1] * node_times[-1] + forward_rate * (t - node_times[-1])
        ) / t

    return [math.expm1(get_zero_rate(month / 12)) for month in range(361)]


def assert_curves_match_bisection(curves, points):
    points_by_curve = defaultdict(list)
    actual_rates = defaultdict(dict)
    for name, anchor_date, *point in points:
        points_by_curve[name, anchor_date].append(point)
    rows = collect_rows(curves)
    for name, anchor_date, month, rate in rows:
        actual_rates[name, anchor_date][month] = rate
    assert points_by_curve and len(rows) == 361 * len(points_by_curve)
    for (name, anchor_date), curve_points in points_by_curve.items():
        expected = dict(enumerate(curve_by_bisection(anchor_date, curve_points)))
        assert actual_rates[name, anchor_date] == pytest.approx(expected, abs=1e-10)


def test_sample_curves_match_bisection(spark, odd_dir):
    points = collect_rows(curve_points_load(spark, odd_dir))
    assert_curves_match_bisection(zero_curve_bootstrap(spark, odd_dir), points)


def test_edge_case_curves_match_bisection_and_unsolvable_curves_are_dropped(spark):
    anchor_date = date(2024, 2, 29)
    solvable = [
        ("one deposit", anchor_date, march(1), "Deposit", 0.05),
        ("one bond", anchor_date, date(2064, 8, 31), "Bond", 0.04),
        ("negative", anchor_date, date(2024, 3, 30), "Deposit", -0.01),
        ("negative", anchor_date, date(2034, 2, 28), "Bond", -0.005),
        ("negative", anchor_date, date(2035, 2, 28), "Bond", 0.0),
        ("steep", anchor_date, date(2024, 3, 5), "Bond", 0.01),
        ("steep", anchor_date, date(2024, 3, 12), "Deposit", 0.02),
        ("steep", anchor_date, date(2027, 12, 31), "Bond", 0.45),
        ("steep", anchor_date, date(2029, 1, 1), "Deposit", 0.9),
    ]
    unsolvable = [
        ("loses all", anchor_date, date(2026, 1, 1), "Deposit", -0.9),
        ("coupons above par", anchor_date, date(2034, 1, 1), "Bond", 0.01),
        ("coupons above par", anchor_date, date(2035, 1, 1), "Bond", 0.5),
        ("coupons above par", anchor_date, date(2036, 1, 1), "Deposit", 0.01),
    ]
    assert_curves_match_bisection(
        zero_curves(create_df(spark, POINT_SCHEMA, *solvable, *unsolvable)), solvable
    )


def test_smile_fits_match_numpy(spark, odd_dir):
    quote_groups = connect_duckdb(odd_dir).sql(
        """SELECT tick_time::DATE, expiration, list([delta - 0.5, mark_iv]) FROM price_ticks
           WHERE feed = 'option' AND mark_iv IS NOT NULL AND delta BETWEEN 0.04 AND 0.96
             AND expiration::DATE - tick_time::DATE >= 3
           GROUP BY 1, 2
           HAVING count(DISTINCT delta) >= 5 AND min(delta) < 0.4 AND max(delta) > 0.6"""
    )
    expected = []
    for day, expiration, quotes in quote_groups.fetchall():
        x, y = np.array(quotes).T
        coefficients = np.polyfit(x, y, 2)
        rmse = math.sqrt(np.mean((y - np.polyval(coefficients, x)) ** 2))
        expected.append((day, expiration, len(x), *coefficients[::-1], rmse))
    assert expected
    assert_rows_equal(options.vol_smile_fit(spark, odd_dir), expected)


def test_exact_smile_has_zero_rmse_and_ineligible_smiles_are_dropped(spark):
    def make_smile_quotes(expiry, deltas):
        return [
            (at(expiry, "08:00"), d, 60 - 10 * (d - 0.5) + 90 * (d - 0.5) ** 2)
            for d in deltas
        ]

    quotes = make_records(
        "expiration delta mark_iv",
        *make_smile_quotes(4, [0.04, 0.3, 0.5, 0.7, 0.96, 0.96, 0.97]),
        *make_smile_quotes(3, [0.1, 0.3, 0.5, 0.7, 0.9]),
        *make_smile_quotes(5, [0.1, 0.3, 0.7, 0.9, 0.9]),
        *make_smile_quotes(6, [0.4, 0.5, 0.6, 0.7, 0.8]),
        *make_smile_quotes(7, [0.5]),
    )
    ticks = table(
        spark, "price_ticks", *quotes, feed="option", tick_time=at(1, "23:59")
    )
    [row] = collect_rows(options.fit_smiles_with_rmse(ticks))
    assert row[:3] == (march(1), at(4, "08:00"), 6)
    assert row[3:] == pytest.approx((60, -10, 90, 0), abs=1e-11)


def test_any_settlement_overrides_all_traded_prices_at_cutoff(spark):
    ticks = make_records(
        "feed symbol tick_time price",
        ("settlement", "a", at(2, "05:00"), 1),
        ("settlement", "A", at(2, "05:00"), 2),
        ("futures", "B", at(1, "22:00"), 3),
        ("settlement", "A", at(12, "04:00:01"), 4),
        ("futures", "B", at(11, "20:30"), 0),
    )
    assert_rows_equal(
        futures_marks_at(table(spark, "price_ticks", *ticks)).drop("tick_time", "feed"),
        [
            (at(1, "22:00"), "A", 2.0),
            (at(1, "23:00"), "B", 3.0),
            (at(11, "21:00"), "B", 0.0),
        ],
    )


def test_hedge_betas_for_leveraged_constant_and_sparse_series(spark):
    btc_prices = [100, 110, 99, 120, 90]
    series = {
        "BTC": btc_prices,
        "SQUARE": [p**2 for p in btc_prices],
        "FLAT": [1] * 5,
        "RARE": [1, 2, 3],
    }
    rows = [
        (coin, at(1, f"0{hour}:30"), price)
        for coin, prices in series.items()
        for hour, price in enumerate(prices)
    ]
    ticks = table(
        spark,
        "price_ticks",
        *make_records("symbol tick_time price", *rows),
        feed="index",
    )
    expected = [("SQUARE", 4, 0.0, 2.0, 1.0), ("FLAT", 4, 0.0, 0.0, None)]
    assert_rows_equal(rates.fit_hedge_betas(ticks), expected)
    assert rates.fit_hedge_betas(ticks, hedge="FLAT").isEmpty()


def test_bar_volatility_with_default_and_textbook_formulas(spark):
    schema = "symbol string, " + ", ".join(f"{column} double" for column in rates.OHLC)
    bars = create_df(spark, schema, *[("A", 1.0, math.e**2, 1.0, math.e)] * 4)
    weight = 2 * math.log(2) - 1
    assert_rows_equal(
        rates.estimate_bar_volatility(bars), [("A", 4, math.sqrt(2 - weight / 8))]
    )
    assert_rows_equal(
        rates.estimate_bar_volatility(bars, textbook=True),
        [("A", 4, math.sqrt(2 - weight))],
    )
