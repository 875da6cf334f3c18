"""Venue account balances at a daily cut-off, as reported by each venue's own feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, struct, when

from closebook.functions import ColumnOrName, evaluate_once
from closebook.functions.times import at_time, day_end, day_of, from_utc, shift
from closebook.operators.days import Calendar, carry_forward
from closebook.operators.picks import last_per_key
from closebook.operators.reshape import union_by_name
from closebook.period import ALL_DAYS, DEFAULT_CUT, Period
from closebook.plans.feeds.layouts import (
    READING_KEY,
    FeedLayout,
    load_feed_layouts,
    has_layout,
    normalise_feed_rows,
)
from closebook.sources.books import read_table


@dataclass(frozen=True)
class PollWindow:
    """The Chicago time window around a daily cut-off in which a poll counts as that day's balance.

    ``instant`` maps a date to its cut-off, as a Chicago wall-clock time on that date.
    """

    instant: Callable[[ColumnOrName], Column]
    before: timedelta = timedelta(minutes=180)
    after: timedelta = timedelta(minutes=5)

    @classmethod
    def at_cut(cls, cut: time) -> PollWindow:
        """Create a poll window around a fixed time of day."""
        return cls(lambda day: at_time(day, cut))

    def opens(self, day: ColumnOrName) -> Column:
        """Return the start of a day's poll window."""
        return shift(self.instant(day), -self.before)

    def next_day(self, as_of: ColumnOrName) -> Column:
        """Return the first day whose poll window ends at or after ``as_of``."""
        shifted_time = shift(as_of, -self.after)
        day = day_of(shifted_time)
        return date_add(day, (shifted_time > self.instant(day)).cast("int"))


UTC_MIDNIGHT = PollWindow(lambda day: from_utc(day_end(day)))


def get_feed_days(feeds_df: DataFrame, period: Period = ALL_DAYS) -> Calendar:
    """Return the days of the period on which any feed was polled."""
    return Calendar.of(feeds_df.where(period.spans("as_of")), day_of("as_of")).only(
        period.days
    )


def balances_at(
    feeds_df: DataFrame, calendar: Calendar, poll_window: PollWindow
) -> DataFrame:
    """Return each balance's latest reading in each day's poll window, omitting stale accounts.

    Null and zero balances are dropped last, so that an older reading never replaces an emptied
    balance. Timestamp ties resolve to the larger balance. The feeds are scanned twice: around the
    report days for most layouts, and over the full history for ``never_stale`` layouts.
    """
    period = Period(calendar.days or None)
    polls_df = feeds_df.where(period.spans("as_of", None, 1)).withColumn(
        "report_day", evaluate_once(poll_window.next_day("as_of"))
    )
    in_window_df = polls_df.where(
        period.spans("as_of", 1, 1)
        & (col("as_of") >= poll_window.opens("report_day"))
        & calendar.contains("report_day")
    )
    layouts = load_feed_layouts(feeds_df.sparkSession)
    fresh_df = _get_latest_readings(
        in_window_df, [layout for layout in layouts if not layout.never_stale]
    )
    never_stale_df = _get_latest_readings(
        polls_df, [layout for layout in layouts if layout.never_stale]
    )
    never_stale_df = never_stale_df.withColumnRenamed("report_day", "polled_for")
    forward_filled_df = carry_forward(
        never_stale_df, READING_KEY, "polled_for", calendar
    ).drop("polled_for")

    # A window partition holds one account and day, already reduced to the latest readings.
    as_of = col("as_of")
    is_full_snapshot = col("whole_snapshot")
    last_snapshot = F.max(when(is_full_snapshot, as_of)).over(
        Window.partitionBy("report_day", "account")
    )
    return (
        union_by_name(fresh_df, forward_filled_df)
        .withColumn("is_current", ~is_full_snapshot | (as_of == last_snapshot))
        .where("is_current")
        .select("report_day", *READING_KEY, "balance", "as_of")
        .transform(last_per_key, ["report_day", *READING_KEY], ["as_of", "balance"])
        .where(col("balance") != 0)
    )


def find_stale_feeds(
    feeds_df: DataFrame, calendar: Calendar, poll_window: PollWindow
) -> DataFrame:
    """Find accounts polled before a day's poll window but not in it, and whether they resumed."""
    last_polls_df = (
        feeds_df.where(col("as_of").isNotNull())
        .groupBy("account", poll_window.next_day("as_of").alias("known_from"))
        .agg(F.max("as_of").alias("last_as_of"))
    )
    latest_as_of = F.max("last_as_of").over(Window.partitionBy("account"))
    last_polls_df = last_polls_df.withColumn(
        "resumed", col("last_as_of") < latest_as_of
    )
    return (
        carry_forward(last_polls_df, ["account"], "known_from", calendar)
        .where(col("last_as_of") < poll_window.opens("report_day"))
        .select(
            "report_day",
            "account",
            "last_as_of",
            datediff("report_day", day_of("last_as_of")).alias("silent_days"),
            "resumed",
        )
    )


def _get_latest_readings(
    polls_df: DataFrame, layouts: Sequence[FeedLayout]
) -> DataFrame:
    """Return each balance's latest reading per report day, or its sum per timestamp if summed."""
    summed_at = when(has_layout(layouts, lambda layout: layout.summed), col("as_of"))
    is_full_snapshot = has_layout(layouts, lambda layout: layout.whole_snapshot)
    keys = ["report_day", *READING_KEY, "whole_snapshot"]
    latest = F.max(struct("as_of", "balance"))
    summed_balance = F.sum(when(col("summed_at").isNotNull(), col("balance")))
    return (
        normalise_feed_rows(polls_df, layouts)
        .withColumns({"summed_at": summed_at, "whole_snapshot": is_full_snapshot})
        .groupBy(*keys, "summed_at")
        .agg(
            coalesce(summed_balance, latest["balance"]).alias("balance"),
            latest["as_of"].alias("as_of"),
        )
        .drop("summed_at")
    )


def stale_balance_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the venue accounts missing from each day's balances because their feed was stale."""
    feeds_df = read_table(spark, data_dir, "balance_feeds")
    return find_stale_feeds(
        feeds_df, get_feed_days(feeds_df), PollWindow.at_cut(DEFAULT_CUT)
    )
