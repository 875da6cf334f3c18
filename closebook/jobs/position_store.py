"""Full position history, stored to support point-in-time queries without running a daily close."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl

from closebook.functions.times import MICROSECOND, day_of
from closebook.operators.days import Calendar
from closebook.operators.reshape import union_by_name
from closebook.period import Period
from closebook.plans.positions.futures import settled_positions
from closebook.plans.positions.snapshots import CUT_TOLERANCE, net_open_positions
from closebook.plans.positions.spans import (
    SPAN_SCHEMA,
    VENUE,
    futures_spans,
    venue_spans,
)
from closebook.plans.trading.fills import FUTURES
from closebook.session import new_run_dir, run_concurrently
from closebook.sinks.tables import VersionedTable
from closebook.sources.books import Books

POSITION_REPORTS = {
    "net_open_positions_report": net_open_positions,
    "futures_positions": settled_positions,
}

_MAX_VENUE_SPAN = sum(CUT_TOLERANCE, MICROSECOND)


class PositionStore:
    """Venue and futures positions with validity intervals under ``path``, partitioned by end date.

    A point-in-time query reads one or two venue partitions and prunes earlier futures partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._venue, self._futures = (
            VersionedTable(
                spark, f"{path}/{kind}", f"{SPAN_SCHEMA}, last_day date", "last_day"
            )
            for kind in (VENUE, FUTURES)
        )

    def rebuild(self, books: Books) -> None:
        """Overwrite the full history, as a late fill changes all later spans of its contract."""

        def write_spans(table: VersionedTable, spans: DataFrame) -> None:
            table.replace(
                spans.withColumn("last_day", nvl(day_of("valid_to"), lit(date.max)))
            )

        run_concurrently(
            self._spark,
            lambda: write_spans(self._venue, venue_spans(books.position_snapshots)),
            lambda: write_spans(self._futures, futures_spans(books.fills)),
        )

    def history(self) -> DataFrame:
        """Return all venue and futures position spans."""
        return union_by_name(self._venue.read(), self._futures.read()).drop("last_day")

    def at(self, as_of: datetime) -> DataFrame:
        """Return the position spans valid at ``as_of``, given in Chicago local time."""
        as_of_date = as_of.date()
        venue_days = Calendar(
            tuple(sorted({as_of_date, (as_of + _MAX_VENUE_SPAN).date()}))
        )
        futures_days = Calendar(
            tuple(day for day in self._futures.calendar().days if day >= as_of_date)
        )
        spans = union_by_name(
            self._venue.read(venue_days), self._futures.read(futures_days)
        ).drop("last_day")
        as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
        has_ended = col("valid_to").isNotNull() & (col("valid_to") <= as_of_ts)
        return spans.where((col("valid_from") <= as_of_ts) & ~has_ended)


def report_at(books: Books, name: str, as_of: datetime) -> DataFrame:
    """Compute one valuation in ``POSITION_REPORTS``, cut at ``as_of`` in Chicago local time."""
    return POSITION_REPORTS[name](books, Period.of([as_of.date()], as_of.time()))


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every venue and futures position with its validity interval."""
    store = PositionStore(spark, new_run_dir(spark, "position-history"))
    store.rebuild(Books(spark, data_dir))
    return store.history()
