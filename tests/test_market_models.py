"""Tests for the volatility surface, return factors and feed outages. Inline ticks are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from closebook.expected_sql import build_expected_sql
from closebook.functions.fitting import interpolate, isotonic_regression
from closebook.jobs.risk_model import RiskModel
from closebook.operators.covariance import covariances
from closebook.plans.market.outages import find_feed_outages
from closebook.plans.market.surface_grid import surface_grid
from closebook.sources.books import Books
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.made_up import at, create_df, march, make_records, table
from tests.workers import tasks_need_no_package

HOUR = timedelta(hours=1)


def test_isotonic_regression_matches_minimax_formula(spark):
    rng = random.Random(0)

    def fit_minimax(values, weights):
        def weighted_mean(first, last):
            return float(
                np.average(values[first : last + 1], weights=weights[first : last + 1])
            )

        indices = range(len(values))
        return [
            max(min(weighted_mean(a, b) for b in indices[i:]) for a in indices[: i + 1])
            for i in indices
        ]

    cases = [
        (
            n,
            [float(rng.randrange(6)) for _ in range(n % 9)],
            rng.choices([1, 2, 50], k=n % 9),
        )
        for n in range(200)
    ]
    df = create_df(spark, "n int, values array<double>, weights array<bigint>", *cases)
    expected = [(n, fit_minimax(values, weights)) for n, values, weights in cases]
    assert_rows_equal(
        df.select("n", isotonic_regression("values", "weights")), expected
    )


def test_interpolation_includes_endpoints_and_does_not_extrapolate(spark):
    xs, ys = lit([1, 3, 5]), lit([2.0, 4.0, 0.0])
    interpolated_df = spark.range(7).select("id", interpolate(xs, ys, "id"))
    assert_rows_equal(interpolated_df, enumerate([None, 2.0, 3.0, 4.0, 2.0, 0.0, None]))


def flat_smile(tenor_days, volatility, copies=1):
    quote = {
        "mark_iv": volatility,
        "expiration": at(1, "00:00") + timedelta(tenor_days),
    }
    return [quote | {"delta": delta} for delta in (0.1, 0.3, 0.5, 0.7, 0.9)] * copies


def test_decreasing_variances_are_pooled_with_quote_count_weights(spark):
    # Total variances are 1000, 500 and 3600. The first two are pooled to (1000 + 4 * 500) / 5.
    quotes = [
        *flat_smile(10, 10.0),
        *flat_smile(20, 5.0, copies=4),
        *flat_smile(36, 10.0),
    ]
    ticks = table(
        spark, "price_ticks", *quotes, feed="option", tick_time=at(1, "12:00")
    )
    grid = surface_grid(ticks, deltas=[25], tenors=[5, 10, 15, 28, 36, 72])
    variances = grid.selectExpr("tenor_days", "iv * iv * tenor_days", "extrapolated")
    interpolated_rows = [
        (10, 600.0, False),
        (15, 600.0, False),
        (28, 2100.0, False),
        (36, 3600.0, False),
    ]
    assert_rows_equal(
        variances, [(5, 300.0, True), *interpolated_rows, (72, 7200.0, True)]
    )


def test_surface_grid_has_no_calendar_arbitrage(spark, odd_dir):
    grid = surface_grid(Books(spark, odd_dir).price_ticks, tenors=range(1, 200, 3))
    previous_variance = (
        "lag(w) OVER (PARTITION BY quote_date, delta_pct ORDER BY tenor_days)"
    )
    variances = grid.withColumn("w", expr("iv * iv * tenor_days"))
    assert (
        variances.selectExpr(f"w - {previous_variance} AS step")
        .agg(F.min("step"))
        .first()[0]
        > -1e-6
    )


@pytest.mark.parametrize("tile_size", [4, 1024])
def test_tiled_covariances_match_numpy(spark, tile_size):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(14, 37)) * (rng.random((14, 37)) < 0.3)
    dense[0], dense[1], dense[2] = 0.1, 1e9 + rng.normal(size=37), np.eye(37)[36]
    series, steps = np.nonzero(dense)
    sparse_table = pa.table(
        {"series": series.astype(str), "step": steps, "value": dense[series, steps]}
    )
    expected = [
        (str(a), str(b), float(value))
        for (a, b), value in np.ndenumerate(np.cov(dense))
    ]
    assert_rows_equal(
        covariances(spark.createDataFrame(sparse_table), 37, tile_size), expected
    )


def test_risk_model_matches_numpy_on_dense_returns(spark, odd_dir, tmp_path):
    with connect_duckdb(odd_dir) as connection:
        samples = connection.sql(build_expected_sql("hourly_price_samples")).fetchall()
    symbols = sorted({row[0] for row in samples})
    first_hour = min(row[1] for row in samples)
    prices = np.full(
        (len(symbols), (max(row[1] for row in samples) - first_hour) // HOUR + 1),
        np.nan,
    )
    for symbol, hour, price in sorted(samples):
        prices[symbols.index(symbol), (hour - first_hour) // HOUR :] = price
    cov_matrix = np.cov(np.nan_to_num(np.diff(np.log(prices))))
    eigenvectors, variances, _ = np.linalg.svd(cov_matrix)

    model = RiskModel(spark, str(tmp_path))
    with tasks_need_no_package():
        factors = model.fit(Books(spark, odd_dir))
    expected = [
        (
            factor_number,
            symbol,
            float(loading * np.sign(max(vector, key=abs))),
            variance * 1e9,
            explained_ratio,
        )
        for factor_number, (vector, variance) in enumerate(
            zip(eigenvectors.T, variances.tolist()), 1
        )
        if (explained_ratio := variance / float(variances.sum())) > 0.000001
        for symbol, loading in zip(symbols, vector)
    ]
    assert_rows_equal(
        factors.withColumn("factor_variance", expr("factor_variance * 1e9")), expected
    )
    stored_covariances = model.covariances.read().selectExpr(
        "symbol", "other_symbol", "covariance * 1e9"
    )
    cov_entries = np.ndenumerate(cov_matrix * 1e9)
    assert_rows_equal(
        stored_covariances,
        [(symbols[a], symbols[b], float(value)) for (a, b), value in cov_entries],
    )


@pytest.mark.parametrize(
    "prices, factors",
    [([1.0, 2.0], 0), ([1.0, 2.0, 4.0, 8.0], 0), ([1.0, None, 2.0], 1)],
)
def test_factors_require_three_hours_and_nonzero_variance(report, prices, factors):
    ticks = [(at(1, "00:30") + n * HOUR, price) for n, price in enumerate(prices)]
    tick_records = make_records("tick_time price", *ticks, feed="index", symbol="BTC")
    assert report("coin_return_factors", price_ticks=tick_records).count() == factors


def test_detects_resolved_and_ongoing_feed_outages(spark):
    ticks = make_records(
        "symbol tick_time price",
        ("F", at(1, "00:00"), 1.0),
        ("f", at(1, "00:00"), 2.0),
        ("F", at(1, "01:05"), 1.0),
        ("F", at(1, "01:30"), 0.0),
        ("f", at(1, "02:10:00.5"), 1.0),
        ("G", at(1, "04:00"), 1.0),
        feed="futures",
    )
    ticks_df = table(spark, "price_ticks", *ticks)
    resolved_outage = (
        "F",
        at(1, "01:05"),
        at(1, "02:10:00.5"),
        3900.5,
        at(1, "00:00"),
        2,
    )
    ongoing_outage = ("F", at(1, "02:10:00.5"), None, 6599.5, at(1, "02:10:00.5"), 1)
    assert_rows_equal(
        find_feed_outages(ticks_df).drop("feed", "endpoint"),
        [resolved_outage, ongoing_outage],
    )

    next_day_outages = find_feed_outages(
        ticks_df, 2 * HOUR, now=lit(march(2)).cast("timestamp_ntz")
    )
    assert sorted(
        collect_rows(next_day_outages.select("symbol", "gap_end", "run_ticks"))
    ) == [
        ("F", None, 3),
        ("G", None, 1),
    ]
