"""Daily CSV reports, partitioned by day. Rerunning a day overwrites its entire partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import partial
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, to_timestamp_ntz
from pyspark.sql.types import StructType

from closebook.files import Folder
from closebook.functions import ColumnOrName, as_column
from closebook.functions.times import BOOK_ZONE, day_of, from_utc
from closebook.operators.days import Calendar
from closebook.operators.reshape import empty_frame
from closebook.period import DEFAULT_CUT, Period
from closebook.session import run_concurrently

_CSV_OPTIONS = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "lineSep": "\n",
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Null is written as an empty field and the empty string as "". Spark only distinguishes them
    # on read if nullValue is not the empty string.
    "nullValue": "\0",
}


@dataclass(frozen=True)
class Report:
    """Definition of a daily report.

    Partitioned by date or, with ``by_cut``, by the UTC cutoff timestamp. ``order`` returns the sort
    columns; a day's rows are then sorted across its files, taken in file name order.
    """

    name: str
    by_cut: bool = False
    order: Callable[[], Sequence[ColumnOrName]] = tuple

    @property
    def folder_column(self) -> str:
        """The name of the partition column."""
        return "cut_utc" if self.by_cut else "day"

    def day_name(self, day: date, cut: time) -> str:
        """Return a day's partition value. A cutoff in a DST gap or overlap uses standard time."""
        if not self.by_cut:
            return day.isoformat()
        local_cutoff = datetime.combine(day, cut, ZoneInfo(BOOK_ZONE))
        utc_cutoffs = [
            local_cutoff.replace(fold=fold).astimezone(timezone.utc) for fold in (0, 1)
        ]
        return f"{max(utc_cutoffs):%Y-%m-%d_%H%M%S}"


@dataclass(frozen=True)
class ReportFolder:
    """Reader and writer for reports under ``path``, restricted to the days in ``calendar``.

    Each partition, ``<report>/day=2024-03-01`` or ``<report>/cut_utc=2024-03-01_220000``, holds
    one or more CSV files depending on its size, each with a header.
    """

    spark: SparkSession
    path: str
    calendar: Calendar
    cut: time = DEFAULT_CUT

    @classmethod
    def holding(
        cls, spark: SparkSession, path: str, report: Report, period: Period
    ) -> Self:
        """Open ``path`` for the days in ``period`` that have a report partition at its cutoff."""
        values = {
            name.partition("=")[2] for name in Folder(spark, path).names_in(report.name)
        }
        partition_dates = {date.fromisoformat(value[:10]) for value in values}
        # An evening cutoff in Chicago falls on the next date in UTC.
        candidate_days = partition_dates | {
            day - timedelta(days=1) for day in partition_dates
        }
        days = sorted(
            day for day in candidate_days if report.day_name(day, period.cut) in values
        )
        return cls(spark, path, Calendar(tuple(days)).only(period.days), period.cut)

    def write(self, report: Report, rows: DataFrame) -> None:
        """Overwrite each day's partition, using the first column of ``rows`` as the date.

        A single job writes all days and commits them on completion, so an interrupted run leaves
        no partial partition. That job skips days with no rows; they get a header-only file.
        """
        folder = Folder(self.spark, f"{self.path}/{report.name}")
        partitions = [self._day_folder(report, day) for day in self.calendar.days]
        previous_files = {name: folder.any_name_in(name) for name in partitions}
        (
            self._filed(report, rows)
            .write.partitionBy(report.folder_column)
            .options(partitionOverwriteMode="dynamic", **_CSV_WRITE_OPTIONS)
            .csv(folder.path, mode="overwrite")
        )

        def has_new_files(partition: str) -> bool:
            if previous_files[partition] is None:
                return folder.any_name_in(partition) is not None
            return not folder.exists(f"{partition}/{previous_files[partition]}")

        def write_header(partition: str) -> None:
            empty_df = empty_frame(self.spark, rows.schema)
            empty_df.write.options(**_CSV_WRITE_OPTIONS).csv(
                f"{folder.path}/{partition}", mode="overwrite"
            )

        empty_partitions = [name for name in partitions if not has_new_files(name)]
        run_concurrently(
            self.spark, *(partial(write_header, name) for name in empty_partitions)
        )

    def write_all(self, reports: Mapping[Report, DataFrame]) -> None:
        """Write several reports concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *item) for item in reports.items())
        )

    def read(self, report: Report, schema: StructType | str) -> DataFrame:
        """Read a report with an explicit schema, deriving the first column's date from the path.

        The job fails if a header or value doesn't match the schema.
        """
        if not self.calendar.days:
            return empty_frame(self.spark, schema)
        column_count = len(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        df = (
            self.spark.read.schema(schema)
            .option("maxColumns", 2 * column_count)
            .options(basePath=f"{self.path}/{report.name}", **_CSV_READ_OPTIONS)
            .csv([self.day_path(report, day) for day in self.calendar.days])
        )
        partition_value = col(report.folder_column).cast("string")
        if report.by_cut:
            partition_value = from_utc(
                to_timestamp_ntz(partition_value, lit("yyyy-MM-dd_HHmmss"))
            )
        return df.withColumn(df.columns[0], day_of(partition_value)).drop(
            report.folder_column
        )

    def publish(self, report: Report, rows: DataFrame) -> DataFrame:
        """Write a report and read it back, so that downstream steps don't recompute it."""
        self.write(report, rows)
        return self.read(report, rows.schema)

    def day_path(self, report: Report, day: date) -> str:
        """Return the path of a report's partition for ``day``."""
        return f"{self.path}/{report.name}/{self._day_folder(report, day)}"

    def _day_folder(self, report: Report, day: date) -> str:
        return f"{report.folder_column}={report.day_name(day, self.cut)}"

    def _filed(self, report: Report, rows: DataFrame) -> DataFrame:
        """Filter to the calendar's days, add the partition column and repartition to avoid skew.

        Partitions are sorted by all columns to keep row order deterministic across reruns.
        """
        partition_column = report.folder_column
        day_column = rows.columns[0]
        order = report.order()
        values = [report.day_name(day, self.cut) for day in self.calendar.days]
        filtered_df = rows.where(self.calendar.contains(day_column))
        output_df = filtered_df.withColumn(
            partition_column, self.calendar.label(day_column, values)
        )
        if order:
            output_df = output_df.repartitionByRange(
                partition_column, *order, spark_partition_id()
            )
        else:
            output_df = output_df.hint("rebalance", partition_column)
        return output_df.sortWithinPartitions(
            partition_column, *order, *map(as_column, rows.columns)
        )
