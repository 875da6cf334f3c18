"""Date, timestamp and time zone helpers.

All timestamps are ``timestamp_ntz`` and every conversion uses an explicit time zone, so results
never depend on the session or system time zone. Conversions use epoch microseconds because
``convert_timezone`` resolves its time zones for every row, which makes it several times slower.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_add,
    date_sub,
    floor,
    format_string,
    from_utc_timestamp,
    greatest,
    lit,
    regexp_replace,
    replace,
    rpad,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    weekday,
    when,
)

from closebook.functions import ColumnOrName, as_column

BOOK_ZONE = "America/Chicago"
MICROSECOND = timedelta(microseconds=1)

# Epoch microseconds of 2009-01-01 and 2100-01-01. Out-of-range values are corrupt or in other units.
VALID_MICROS_RANGE = (1230768000000000, 4102444800000000)


def midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at 00:00 on a date."""
    return as_column(day).cast("timestamp_ntz")


def day_end(day: ColumnOrName) -> Column:
    """Return the timestamp at 00:00 on the following date."""
    return midnight(date_add(day, 1))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp, without time zone conversion."""
    return as_column(timestamp).cast("date")


def at_time(day: ColumnOrName, time_of_day: time) -> Column:
    """Combine a date and ``time_of_day`` into a local timestamp."""
    return shift(midnight(day), _since_midnight(time_of_day))


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return as_column(timestamp) + lit(duration)


def cut_day(timestamp: ColumnOrName, cutoff: time) -> Column:
    """Return the date of the first daily ``cutoff`` at or after a timestamp."""
    return day_of(
        shift(timestamp, timedelta(days=1) - _since_midnight(cutoff) - MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds, without time zone conversion."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_utc(wall_time: ColumnOrName, zone: str = BOOK_ZONE) -> Column:
    """Convert local time in ``zone`` to UTC, using standard time for DST gaps and overlaps.

    Spark resolves an ambiguous hour as daylight time. Adding an hour to get past the transition,
    converting, then subtracting the hour gives the standard-time result, which is always the later.
    """
    local_micros = to_epoch_micros(wall_time)
    hour_micros = timedelta(hours=1) // MICROSECOND

    def to_utc_micros(micros: Column) -> Column:
        return unix_micros(to_utc_timestamp(timestamp_micros(micros), zone))

    return time_at_micros(
        greatest(
            to_utc_micros(local_micros),
            to_utc_micros(local_micros + hour_micros) - hour_micros,
        )
    )


def from_utc(utc_time: ColumnOrName, zone: str = BOOK_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    timestamp = timestamp_micros(to_epoch_micros(utc_time))
    return time_at_micros(unix_micros(from_utc_timestamp(timestamp, zone)))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return call_function("div", as_column(timestamp) - _epoch(), lit(MICROSECOND))


def time_at_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return _epoch() + lit(MICROSECOND) * as_column(micros)


def epoch_micros(utc_time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch microseconds; null outside ``VALID_MICROS_RANGE``."""
    return _valid_micros_or_null(to_epoch_micros(utc_time))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC timestamp; null outside ``VALID_MICROS_RANGE``."""
    return time_at_micros(_valid_micros_or_null(as_column(micros)))


def roll_to_friday(day: ColumnOrName) -> Column:
    """Roll weekend dates back to Friday, leaving weekdays unchanged."""
    return date_sub(day, greatest(weekday(day) - 4, lit(0)))


def previous_business_day(day: ColumnOrName) -> Column:
    """Return the last weekday (Monday to Friday) before a date."""
    return roll_to_friday(date_sub(day, 1))


def is_weekday(day: ColumnOrName) -> Column:
    """Return whether a date falls on Monday to Friday."""
    return weekday(day) < 5


def parse_iso_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyyMMdd`` date; null for other formats and invalid dates."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def parse_wall_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; null for other formats."""
    text = as_column(text)
    well_formed = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def parse_iso_utc(text: ColumnOrName) -> Column:
    """The UTC time of text like ``2024-03-01T22:00:00.000000Z``; null for other text."""
    text = as_column(text)
    pattern = r"\A(.{10})T(.+)Z\z"
    return when(
        text.rlike(pattern), parse_wall_time(regexp_replace(text, pattern, "$1 $2"))
    )


def compact_day_text(day_or_time: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return replace(day_of(day_or_time).cast("string"), lit("-"))


def format_wall_time(timestamp: ColumnOrName, fraction_digits: int = 6) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` with fractional seconds truncated to ``fraction_digits``.

    Avoids ``date_format``, which converts through the session time zone and therefore shifts
    timestamps that fall in one of its DST gaps.
    """
    text = as_column(timestamp).cast("string")
    seconds = text.substr(1, 19)
    if not fraction_digits:
        return seconds
    return concat(seconds, lit("."), rpad(text.substr(21, 6), fraction_digits, "0"))


def iso_utc_text(utc_time: ColumnOrName) -> Column:
    """A UTC time as text like ``2024-03-01T22:00:00.000000Z``."""
    return concat(replace(format_wall_time(utc_time), lit(" "), lit("T")), lit("Z"))


def zoned_time_text(utc_time: ColumnOrName, zone: str = BOOK_ZONE) -> Column:
    """A UTC time as wall time of ``zone`` with its offset, like ``2024-03-01 16:00:00-06:00``."""
    wall_time = from_utc(utc_time, zone)
    offset = (seconds_between(utc_time, wall_time) / 60).cast("int")
    sign = when(offset < 0, "-").otherwise("+")
    offset_text = format_string(
        "%02d:%02d", floor(F.abs(offset) / 60), F.abs(offset) % 60
    )
    return concat(format_wall_time(wall_time, fraction_digits=0), sign, offset_text)


def _valid_micros_or_null(micros: Column) -> Column:
    return when(micros.between(*VALID_MICROS_RANGE), micros)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _since_midnight(time_of_day: time) -> timedelta:
    return datetime.combine(date.min, time_of_day) - datetime.min
