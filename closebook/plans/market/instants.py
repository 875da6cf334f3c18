"""Parsing of user-supplied pricing timestamps in the formats used by the firm's systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

from closebook.functions import times
from closebook.operators.series import Instants


def parse_instants(spark: SparkSession, values: Sequence[str | int]) -> Instants:
    """Parse timestamps given as Chicago local time, ISO 8601 in UTC, or epoch microseconds.

    Examples: ``2024-03-01 16:00:00`` (fractional seconds optional), ``2024-03-01T22:00:00Z`` and
    ``1709330400000000``. Other formats, and epoch values before 2009 or after 2100, raise
    ``ValueError``.
    """
    if not values:
        raise ValueError("no instant is given")
    text = col("text")
    utc_time = coalesce(
        times.to_utc(times.parse_wall_time(text)),
        times.parse_iso_utc(text),
        times.from_epoch_micros(when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))),
    )
    inputs = spark.range(1).select(
        explode(lit([str(value) for value in values])).alias("text")
    )
    micros_by_text = dict(
        inputs.select(text, times.to_epoch_micros(utc_time)).collect()
    )
    if malformed := [
        raw_text for raw_text, instant in micros_by_text.items() if instant is None
    ]:
        raise ValueError(f"not an instant: {', '.join(malformed)}")
    return Instants(tuple(sorted(set(micros_by_text.values()))))
