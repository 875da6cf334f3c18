"""The reporting calendar and daily operators: forward fill, running totals and lag.

All operators expect input that is already aggregated to daily grain. A key's window therefore holds
one row per day of history, regardless of how many source rows the key has.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    nvl,
    size,
    sort_array,
    unix_date,
    when,
)

from closebook.functions import ColumnOrName, as_column

_MAX_TABULATED_DAYS = 20_000


@dataclass(frozen=True)
class Calendar:
    """Distinct days in ascending order.

    A calendar's size depends only on the history length, not on data volume. It is embedded in
    expressions as an array literal, so rows can be exploded across days without a join.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, day: ColumnOrName) -> Calendar:
        """Build a calendar from the distinct non-null dates in a column."""
        return cls(tuple(df.agg(sort_array(collect_set(day))).first()[0]))

    def only(self, days: Iterable[date] | None) -> Calendar:
        """Return the intersection with ``days``, or the full calendar if ``days`` is ``None``."""
        return (
            self
            if days is None
            else Calendar(tuple(sorted(set(self.days) & set(days))))
        )

    def in_force_on(self, dates: Iterable[date]) -> Calendar:
        """Return a calendar containing the latest day on or before each of ``dates``."""
        counts = {bisect_right(self.days, as_of_date) for as_of_date in dates}
        return Calendar(tuple(self.days[count - 1] for count in sorted(counts - {0})))

    def as_array(self) -> Column:
        """Return the days as an array literal."""
        return _literal_array(self.days, "date")

    def to_frame(
        self, spark: SparkSession, output_col: str = "report_day"
    ) -> DataFrame:
        """Return a DataFrame with one row per day."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias(output_col))

    def each_day(self) -> Column:
        """Return a generator expression that explodes a row into one row per day."""
        return explode(self.as_array())

    def each_day_in(
        self, start: ColumnOrName, stop: ColumnOrName | None = None
    ) -> Column:
        """Explode the calendar's days in ``[start, stop)``; a null ``stop`` is unbounded."""
        start_idx = self.count_before(start)
        stop_idx = lit(len(self.days)) if stop is None else self.count_before(stop)
        return explode(F.slice(self.as_array(), start_idx + 1, stop_idx - start_idx))

    def count_before(self, day: ColumnOrName) -> Column:
        """Count the calendar's days before ``day``, or all of them if ``day`` is null.

        Uses a lookup table with one entry per date, so the cost doesn't grow with the history.
        Falls back to a linear scan only when an outlier date decades away would bloat the table.
        """
        span = (self.days[-1] - self.days[0]).days + 1 if self.days else 0
        if not 0 < span <= _MAX_TABULATED_DAYS:
            remaining_days = F.filter(self.as_array(), lambda d: d >= as_column(day))
            return len(self.days) - size(remaining_days)
        first_day = self.days[0]
        counts = [
            bisect_left(self.days, first_day + timedelta(days=n)) for n in range(span)
        ]
        offset = datediff(day, lit(first_day))
        out_of_range_count = when(offset < 0, 0).otherwise(len(self.days))
        return nvl(get(_literal_array(counts, "int"), offset), out_of_range_count)

    def count_between(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Count the calendar's days between ``start`` and ``end``, inclusive."""
        return self.count_before(date_add(end, 1)) - self.count_before(start)

    def contains(self, day: ColumnOrName) -> Column:
        """Check whether ``day`` is in the calendar."""
        next_day = get(self.as_array(), self.count_before(day))
        return coalesce(next_day == as_column(day), lit(False))

    def label(self, day: ColumnOrName, labels: Sequence[str]) -> Column:
        """Look up the label of a day in the calendar. Labels must not contain commas or quotes."""
        return get(_literal_array(labels, "string"), self.count_before(day))

    def latest_by(
        self, day: ColumnOrName, max_lookback_days: int | None = None
    ) -> Column:
        """Return the latest day on or before ``day`` within ``max_lookback_days``, or null."""
        latest = get(self.as_array(), self.count_before(date_add(day, 1)) - 1)
        if max_lookback_days is None:
            return latest
        return when(datediff(day, latest) <= max_lookback_days, latest)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    calendar: Calendar,
    output_col: str = "report_day",
) -> DataFrame:
    """Forward-fill each key's latest rows by ``day`` onto every day in the calendar.

    Equivalent to an as-of join of all days with all keys. Each row is valid until its key's next
    day and is exploded only over that interval, so the cost is proportional to the output size.
    """
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(day).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    intervals = df.where(col(day).isNotNull()).withColumn(
        "_until", F.min(day).over(later_days_window)
    )
    return intervals.select(
        calendar.each_day_in(day, "_until").alias(output_col), *df.columns
    )


def running_totals(
    daily: DataFrame, keys: Sequence[str], day: str, totals: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative aggregates per key over daily rows.

    The result has the keys, the ``totals`` and their validity interval: ``valid_from`` and the
    exclusive ``valid_until``, which is null for the latest row. If a day has several rows, all but
    the last have an empty interval.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        *keys,
        col(day).alias("valid_from"),
        lead(day).over(window).alias("valid_until"),
        *(
            aggregate.over(cumulative_window).alias(name)
            for name, aggregate in totals.items()
        ),
    )


def is_valid_on(day: ColumnOrName) -> Column:
    """Check whether ``day`` is within the validity interval of a :func:`running_totals` row."""
    day = as_column(day)
    return (day >= col("valid_from")) & coalesce(day < col("valid_until"), lit(True))


def previous_day_value(value_col: str, keys: Sequence[str], day: str) -> Column:
    """Return ``value_col`` at ``day - 1``, or null if missing. Expects one row per key and day."""
    window = Window.partitionBy(*keys).orderBy(day)
    return when(lag(day).over(window) == date_sub(day, 1), lag(value_col).over(window))


def _literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal from a single SQL string, avoiding one JVM call per element."""
    array_sql = f"split('{','.join(map(str, values))}', ',')" if values else "array()"
    return expr(f"CAST({array_sql} AS array<{element_type}>)")
