"""Parallel JDBC reads from the firm's relational databases."""

from __future__ import annotations

import operator
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.closebook.store."


@dataclass(frozen=True)
class Store:
    """A database configured through Spark JDBC options, which are excluded from ``repr``."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> Store:
        """Create a store from the ``spark.closebook.store.<name>.<option>`` session settings.

        ``url`` is required and any other JDBC option may be given. ``passwordVariable`` names an
        environment variable holding the password, which keeps it out of config files.
        """
        prefix = f"{SETTINGS_PREFIX}{name}."
        keys = [key for key in spark.conf.getAll if key.startswith(prefix)]
        options = {key.removeprefix(prefix): spark.conf.get(key) for key in keys}
        if "url" not in options:
            raise KeyError(f"no store {name!r}: set {prefix}url")
        if password_env_var := options.pop("passwordVariable", None):
            options["password"] = os.environ[password_env_var]
        return cls(spark, options)

    def table(
        self, name: str, split_by: str | None = None, connections: int = 8
    ) -> DataFrame:
        """Read a full table, keeping timestamps timezone-naive as stored.

        If ``split_by`` names a numeric, date or timestamp column, its bounds are queried and the
        read is split into up to ``connections`` range partitions. Nulls go to the first partition.
        """
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        predicates = None
        if split_by:
            bounds_df = self.query(
                f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {name}"
            )
            predicates = _build_partition_predicates(
                split_by, *bounds_df.first(), connections
            )
        return self.spark.read.jdbc(
            options.pop("url"), name, predicates=predicates, properties=options
        )

    def query(
        self, sql: str, split_by: str | None = None, connections: int = 8
    ) -> DataFrame:
        """Read the result of a query in the database's SQL dialect; see :meth:`table`."""
        return self.table(f"({sql}) AS result", split_by, connections)


def _build_partition_predicates(
    column: str, low: Any, high: Any, num_partitions: int
) -> list[str] | None:
    """Build disjoint predicates covering all rows. Spark cannot split TIMESTAMP_NTZ itself."""
    if low == high or num_partitions < 2:
        return None
    divide = operator.floordiv if isinstance(low, int) else operator.truediv
    split_points = sorted(
        {
            low + divide((high - low) * i, num_partitions)
            for i in range(1, num_partitions)
        }
    )
    boundaries = [
        f"'{value}'" if isinstance(value, date) else str(value)
        for value in split_points
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {stop}"
            for start, stop in pairwise(boundaries)
        ),
        f"{column} >= {boundaries[-1]}",
    ]
