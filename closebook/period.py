"""The reporting period: the days that a run covers and the daily cut-off time for positions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub, lit

from closebook.functions import ColumnOrName, as_column
from closebook.functions.times import midnight

DEFAULT_CUT = time(16)


@dataclass(frozen=True)
class Period:
    """The days to report (``None`` for all days in the data) and the cut-off in Chicago time.

    Its predicates compare a stored column with literals, so they are pushed down to the scan and a
    run skips the files of other days.
    """

    days: tuple[date, ...] | None = None
    cut: time = DEFAULT_CUT

    def __post_init__(self) -> None:
        if self.days is not None and not self.days:
            raise ValueError("a period needs at least one day; pass None for all days")

    @classmethod
    def of(cls, days: Iterable[date] | None, cut: time = DEFAULT_CUT) -> Period:
        """Create a period from ``days``, deduplicating and sorting them."""
        return cls(None if days is None else tuple(sorted(set(days))), cut)

    def with_days_before(self, num_days: int = 1) -> Period:
        """Return this period plus ``num_days`` before each day, for comparisons and fallbacks."""
        return self._with_offsets(range(-num_days, 1))

    def widened(self, num_days: int) -> Period:
        """Return this period plus ``num_days`` on either side of each day."""
        return self._with_offsets(range(-num_days, num_days + 1))

    def includes(self, day: ColumnOrName) -> Column:
        """Return whether a date is one of the period's days."""
        if self.days is None:
            return lit(True)
        return as_column(day).isin(*self.days)

    def reaches(self, date_col: str) -> Column:
        """Return whether a date is on or before the last day, for forward-filled inputs."""
        if self.days is None:
            return lit(True)
        return col(date_col) <= max(self.days)

    def spans(
        self, time_col: str, days_before: int | None = 0, days_after: int = 0
    ) -> Column:
        """Return whether a timestamp is between the first and last day, padded by whole days.

        ``days_before=None`` removes the lower bound.
        """
        if self.days is None:
            return lit(True)
        timestamp = col(time_col)
        first_day = lit(min(self.days))
        last_day = lit(max(self.days))
        before_end = timestamp < midnight(date_add(last_day, days_after + 1))
        if days_before is None:
            return before_end
        return before_end & (timestamp >= midnight(date_sub(first_day, days_before)))

    def _with_offsets(self, offsets: range) -> Period:
        if self.days is None:
            return self
        return Period.of(
            (day + timedelta(days=n) for day in self.days for n in offsets), self.cut
        )


ALL_DAYS = Period()
