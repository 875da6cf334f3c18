"""Publish the numbered futures business-day calendar for systems that derive trade dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.times import cut_day, day_of
from closebook.operators.business_days import BusinessDays
from closebook.period import DEFAULT_CUT
from closebook.plans.positions.futures import futures_fills
from closebook.plans.positions.value_dates import get_market_days, value_dates
from closebook.plans.trading.instruments import with_definition
from closebook.session import new_run_dir
from closebook.sinks.tables import VersionedTable
from closebook.sources.books import Books

CALENDAR_SCHEMA = (
    "business_day date, day_number int, previous_day date, holidays array<date>"
)


def calendar_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the calendar table. Subtracting two day numbers gives the gap in business days."""
    return VersionedTable(spark, f"{out_dir}/business_days", CALENDAR_SCHEMA)


def write_market_calendar(books: Books, out_dir: str) -> BusinessDays:
    """Overwrite the calendar table and return the market's business days.

    The table covers all settlements, the business days around every fill, and every traded expiry.
    """
    market = get_market_days(books.daily_marks)
    fills = with_definition(
        futures_fills(books.fills), books.instruments, ["expiration_time"]
    )
    first_day, last_day = (
        cut_day(agg_fn("fill_time"), DEFAULT_CUT) for agg_fn in (F.min, F.max)
    )
    last_expiry = day_of(F.max("expiration_time"))
    bounds = fills.agg(first_day, last_day, last_expiry).toDF("first", "last", "expiry")
    adjacent_days = market.advance("first", -1), market.day(market.number("last") + 1)
    required_days = [
        *filter(None, bounds.select(*adjacent_days, "expiry").first()),
        *market.known.days,
    ]
    date_range = min(required_days, default=date.max), max(
        required_days, default=date.min
    )
    calendar_table(books.spark, out_dir).replace(
        market.to_frame(books.spark, *date_range)
    )
    return market


def futures_value_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market calendar, and return each futures fill's value date and days to expiry."""
    books = Books(spark, data_dir)
    market = write_market_calendar(books, new_run_dir(spark, "market-calendar"))
    return value_dates(books.fills, books.instruments, market)
