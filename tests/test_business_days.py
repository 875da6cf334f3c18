"""Tests for business-day arithmetic against a day-by-day reference, using synthetic calendars."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from closebook.jobs.market_calendar import calendar_table, write_market_calendar
from closebook.operators.business_days import BusinessDays, Roll
from closebook.operators.days import Calendar
from closebook.plans.market.curves import zero_curves
from closebook.plans.positions.value_dates import value_dates
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.made_up import at, books, create_df, march, make_records, table

CALENDARS = {
    "only weekends are known": (),
    "one open Sunday": (march(3),),
    "long closures": (
        date(2024, 1, 30),
        march(2),
        march(5),
        march(6),
        date(2024, 4, 2),
    ),
    "before the numbering starts": (date(1969, 12, 26), date(1970, 1, 6)),
}


class ReferenceCalendar:
    def __init__(self, known):
        self.known = known

    def is_open(self, day):
        in_range = self.known and self.known[0] <= day <= self.known[-1]
        return day in self.known if in_range else day.weekday() < 5

    def nearest(self, day, direction):
        while not self.is_open(day):
            day += timedelta(direction)
        return day

    def roll(self, day, convention):
        direction = 1 if "following" in convention else -1
        rolled = self.nearest(day, direction)
        should_reverse = "modified" in convention and rolled.month != day.month
        return self.nearest(day, -direction) if should_reverse else rolled

    def advance(self, day, offset):
        direction = -1 if offset < 0 else 1
        for _ in range(abs(offset)):
            day = self.nearest(day + timedelta(direction), direction)
        return self.nearest(day, 1)

    def count(self, start, end):
        first, last = sorted([start, end])
        days = sum(
            self.is_open(last - timedelta(n)) for n in range((last - first).days)
        )
        return days if start <= end else -days


@pytest.mark.parametrize("known", CALENDARS.values(), ids=CALENDARS)
def test_operations_match_reference_calendar(spark, known):
    base_date = (*known, march(1))[0]
    market_calendar = BusinessDays(Calendar(known))
    reference = ReferenceCalendar(known)

    def apply_operations(calendar, day, start):
        rolled = [calendar.roll(day, convention) for convention in Roll]
        advanced = [calendar.advance(day, offset) for offset in (-7, -1, 0, 1, 12)]
        return [
            day,
            calendar.is_open(day),
            *rolled,
            *advanced,
            calendar.count(start, day),
        ]

    days_df = spark.range(-40, 110).select(
        date_add(lit(base_date), expr("int(id)")).alias("d")
    )
    expected = [
        apply_operations(reference, base_date + timedelta(n), base_date)
        for n in range(-40, 110)
    ]
    assert_rows_equal(
        days_df.select(apply_operations(market_calendar, col("d"), lit(base_date))),
        expected,
    )
    null_result_df = spark.range(1).select(
        apply_operations(market_calendar, expr("date(NULL)"), lit(base_date))
    )
    assert set(null_result_df.first()) == {None}


@pytest.fixture
def futures_books(spark):
    """Return books for a market that settles on Thu March 7 and Tue March 12, closed in between."""
    fills = make_records(
        "tid symbol fill_time",
        (1, "F", at(7, "16:00")),
        (2, "F", at(7, "16:00:00.000001")),
        (3, "F", at(16, "09:00")),
        (4, "UNLISTED", at(2, "09:00")),
        market="futures",
        endpoint="V",
    )
    listings = make_records(
        "id expiration_time", (1, at(29, "08:00")), (2, at(14, "08:00"))
    )
    marks = make_records("mark_date", (march(7),), (march(12),), source="settlement")
    return books(
        spark,
        fills=table(spark, "fills", *fills),
        instruments=table(spark, "instruments", *listings, symbol="F", endpoint="V"),
        daily_marks=table(
            spark, "daily_marks", *marks, {"mark_date": march(8), "source": "venue"}
        ),
    )


def test_value_dates_and_written_calendar_match_expected_values(
    spark, futures_books, tmp_path
):
    market_calendar = write_market_calendar(futures_books, str(tmp_path))
    value_dates_df = value_dates(
        futures_books.fills, futures_books.instruments, market_calendar
    )
    assert_rows_equal(
        value_dates_df.drop("account", "symbol"),
        [
            (1, march(7), march(7), march(6), march(12), 3),
            (2, march(8), march(12), march(7), march(13), 2),
            (3, march(16), march(18), march(15), march(19), 0),
            (4, march(2), march(4), march(1), march(5), None),
        ],
    )
    written = sorted(collect_rows(calendar_table(spark, str(tmp_path)).read()))
    assert [row[0].day for row in written] == [1, 4, 5, 6, 7, 12, 13, 14, 15, 18, 19]
    assert all((a[0], a[1] + 1) == (b[2], b[1]) for a, b in pairwise(written))
    assert [row for row in written if row[3]] == [
        (march(12), 1, march(7), [march(8), march(11)])
    ]


def test_zero_curve_prices_rolled_payments_at_par(spark):
    # The only open days after the anchor are days 180 and 360, so every payment rolls to one of them.
    market_calendar = BusinessDays(
        Calendar((march(1), date(2024, 8, 28), date(2025, 2, 24)))
    )
    points_df = create_df(
        spark,
        "curve string, anchor_date date, point_type string, maturity_date date, rate double",
        ("US", march(1), "Deposit", date(2024, 8, 24), 0.04),
        ("US", march(1), "Deposit", date(2025, 2, 22), 0.5),
        ("US", march(1), "Bond", date(2025, 2, 23), 0.06),
    )
    rates = dict(
        collect_rows(
            zero_curves(points_df, 12, market_calendar).select(
                "tenor_month", "zero_rate"
            )
        )
    )
    discount_6m = (1 + rates[6]) ** -0.5
    discount_1y = 1 / (1 + rates[12])
    assert (
        1.02 * discount_6m,
        0.03 * discount_6m + 1.03 * discount_1y,
    ) == pytest.approx((1, 1), abs=1e-10)


def test_date_roll_requires_no_join_or_shuffle(spark):
    market_calendar = BusinessDays(Calendar((march(1), march(5))))
    rolled_df = spark.range(9).select(
        market_calendar.roll(expr("date_from_unix_date(int(id))"))
    )
    assert "Exchange" not in get_physical_plan(
        rolled_df
    ) and "Join" not in get_physical_plan(rolled_df)
