"""Holiday-aware business day arithmetic: date rolling, offsets and day counts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    get,
    last_day,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from closebook.functions import ColumnOrName, as_column
from closebook.functions.times import is_weekday
from closebook.operators.days import Calendar

_REFERENCE_MONDAY = date(2001, 1, 1)


class Roll(StrEnum):
    """How to adjust a non-business day. Modified rules reverse direction to stay in the month."""

    FOLLOWING = "following"
    PRECEDING = "preceding"
    MODIFIED_FOLLOWING = "modified-following"
    MODIFIED_PRECEDING = "modified-preceding"


@dataclass(frozen=True)
class BusinessDays:
    """A market's business days: the ``known`` calendar, and Monday to Friday outside its range.

    Days are indexed consecutively, with the first known day at 0. Methods convert between dates and
    indices, so they need no join or iteration, however long a closure lasts. Nulls propagate.
    Argument expressions are repeated in the plan, so when chaining calls, add each result as a
    column before passing it to the next.
    """

    known: Calendar = Calendar(())

    def number(self, day: ColumnOrName) -> Column:
        """Return the index of the first business day on or after ``day``."""
        day = as_column(day)
        return (
            when(day < self._start, _count_weekdays(self._start, day))
            .when(day < self._stop, self.known.count_before(day))
            .otherwise(_count_weekdays(self._stop, day) + len(self.known.days))
        )

    def day(self, index: ColumnOrName) -> Column:
        """Return the business day at ``index``."""
        index = as_column(index)
        n_known = len(self.known.days)
        return (
            when(index < 0, _add_weekdays(self._start, index))
            .when(index < n_known, get(self.known.as_array(), index))
            .otherwise(_add_weekdays(self._stop, index - n_known))
        )

    def is_open(self, day: ColumnOrName) -> Column:
        """Return whether ``day`` is a business day."""
        return self.number(day) == self._last_number(day)

    def roll(self, day: ColumnOrName, convention: Roll = Roll.FOLLOWING) -> Column:
        """Roll ``day`` to a business day using ``convention``. Business days are unchanged."""
        following = self.day(self.number(day))
        preceding = self.day(self._last_number(day))

        def roll_within_month(preferred: Column, fallback: Column) -> Column:
            return when(last_day(preferred) == last_day(day), preferred).otherwise(
                fallback
            )

        return {
            Roll.FOLLOWING: following,
            Roll.PRECEDING: preceding,
            Roll.MODIFIED_FOLLOWING: roll_within_month(following, preceding),
            Roll.MODIFIED_PRECEDING: roll_within_month(preceding, following),
        }[convention]

    def advance(self, day: ColumnOrName, offset: int) -> Column:
        """Shift ``day`` by ``offset`` business days, backwards if negative. Zero rolls forward."""
        start_index = self._last_number(day) if offset > 0 else self.number(day)
        return self.day(start_index + offset)

    def count(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Count the business days in ``(start, end]``; negative if ``end`` is earlier."""
        return self._last_number(end) - self._last_number(start)

    def to_frame(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """Return each ``business_day`` in ``[start, end]`` with its ``day_number`` and ``holidays``.

        ``holidays`` lists the weekdays on which the market was closed since ``previous_day``.
        """
        dates = spark.range(max((end - start).days + 1, 0), numPartitions=1)
        day = col("business_day")
        previous_day = col("previous_day")
        dates_since_previous = sequence(date_add(previous_day, 1), day)
        return (
            dates.select(
                date_add(lit(start), col("id").cast("int")).alias("business_day")
            )
            .where(self.is_open(day))
            .withColumns(
                {"day_number": self.number(day), "previous_day": self.advance(day, -1)}
            )
            .withColumn(
                "holidays",
                F.filter(dates_since_previous, lambda d: (d < day) & is_weekday(d)),
            )
        )

    def _last_number(self, day: ColumnOrName) -> Column:
        """Return the index of the last business day on or before ``day``."""
        return self.number(date_add(day, 1)) - 1

    @property
    def _start(self) -> Column:
        return lit(self.known.days[0] if self.known.days else _REFERENCE_MONDAY)

    @property
    def _stop(self) -> Column:
        return date_add(lit(self.known.days[-1]), 1) if self.known.days else self._start


def _count_weekdays(start: Column, stop: Column) -> Column:
    """Count the weekdays in ``[start, stop)``; negative if ``stop`` is earlier."""
    return _weekday_number(stop) - _weekday_number(start)


def _weekday_number(day: Column) -> Column:
    weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7).cast("int")
    return 5 * weeks + least(weekday(day), lit(5))


def _add_weekdays(start: Column, offset: Column) -> Column:
    """Add ``offset`` weekdays to ``start``, as counted by :func:`_count_weekdays`."""
    index = _weekday_number(start) + offset
    return date_add(lit(_REFERENCE_MONDAY), index + 2 * floor(index / 5).cast("int"))
