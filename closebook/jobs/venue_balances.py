"""Daily report of venue feed balances as of the cut time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.period import ALL_DAYS, Period
from closebook.plans.feeds.balances import PollWindow, balances_at, get_feed_days
from closebook.session import new_run_dir
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

VENUE_BALANCES = Report("raw_exchange_balances", by_cut=True)


def write_venue_balances(
    books: Books, out_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Overwrite the period's venue balance reports as of its cut time, and return their rows."""
    feeds = books.balance_feeds
    folder = ReportFolder(
        books.spark, out_dir, get_feed_days(feeds, period), period.cut
    )
    balances = balances_at(feeds, folder.calendar, PollWindow.at_cut(period.cut))
    return folder.publish(VENUE_BALANCES, balances)


def raw_exchange_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each venue account's daily balances as of the 16:00 Chicago cut."""
    return write_venue_balances(
        Books(spark, data_dir), new_run_dir(spark, "venue-balances")
    )
