"""Parquet tables with idempotent loads that are safe to retry.

They require only a file system. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from closebook.files import Folder
from closebook.operators.days import Calendar
from closebook.operators.joins import broadcast_if_small, lookup
from closebook.operators.keyed import filter_to_key_range
from closebook.operators.reshape import empty_frame
from closebook.session import materialise, run_concurrently
from closebook.sinks.deliveries import DeliveryLog

CombineFn = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table, partitioned as ``<day column>=<day>/load=<name>``.

    Each named load writes only to its own partitions, so a retry overwrites the previous attempt's
    output instead of duplicating it. Any Parquet reader can open the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day_column: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._day_column = day_column
        self._empty = empty_frame(spark, schema)

    def append(
        self,
        load: str,
        rows: DataFrame,
        choose: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a delivery once, even if it is resent under a new name. Missing columns are null.

        Reusing a load name for different rows is rejected. ``choose`` receives the table excluding
        this load and the incoming rows, and returns the rows to append.
        """
        rows = _align_to_schema(self._empty, rows)
        log = DeliveryLog(self._folder)
        load = log.first_name(load, rows)
        if not log.is_loaded(load):
            self.write_load(
                load, choose(self.read(without_load=load), rows) if choose else rows
            )
            log.mark_loaded(load)

    def write_load(self, load: str, rows: DataFrame) -> None:
        """Overwrite a load's partitions. Suits streaming batches, which are identical on retry."""
        (
            _align_to_schema(self._empty, rows)
            .withColumn("load", lit(load))
            .hint("rebalance", self._day_column)
            .write.partitionBy(self._day_column, "load")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._folder.path, mode="overwrite")
        )

    def read(
        self, days: Calendar | None = None, without_load: str | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``days`` and excluding ``without_load``."""
        return self._read(days, ~col("load").eqNullSafe(without_load))

    def read_load(self, load: str, days: Calendar | None = None) -> DataFrame:
        """Read the rows appended by a single load."""
        return self._read(days, col("load") == load)

    def _read(self, days: Calendar | None, load_filter: Column) -> DataFrame:
        partitions = _filter_partitions_by_day(self._folder.names_in("."), days)
        if not partitions:
            return self._empty
        root = self._folder.path
        schema = self._empty.withColumn("load", lit("")).schema
        reader = self._spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*(f"{root}/{name}" for name in partitions))
        return df.where(load_filter).select(*self._empty.columns)


@dataclass(frozen=True)
class Load:
    """Idempotency key for a write: an input name, plus the batch number for a stream."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)

    def includes(self, load: Load) -> bool:
        return self.loads.get(load.name, -1) >= load.number

    def folders_of(self, days: Calendar | None) -> list[str]:
        return _filter_partitions_by_day(self.folders, days)


def _version_file(number: int) -> str:
    return f"versions/{number:010}.json"


class VersionedTable:
    """A mutable table with atomic commits. Readers always see a consistent snapshot.

    Each commit writes a new folder under ``data``, then a manifest under ``versions`` listing the
    table's folders and applied loads. With a ``day_column``, only affected partitions are
    rewritten, so the cost scales with those days rather than with the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._day_column = day_column
        self._empty = empty_frame(spark, schema)
        self._last_seen = 0

    def loads(self) -> list[str]:
        """Return the names of the applied loads, oldest first."""
        return list(self._newest().loads)

    def calendar(self) -> Calendar:
        """Return the days that have data. Requires a ``day_column``."""
        days = [
            date.fromisoformat(_parse_partition_day(name))
            for name in self._newest().folders
        ]
        return Calendar(tuple(sorted(days)))

    def has_applied(self, load: Load) -> bool:
        """Return whether a load has already been committed."""
        return self._newest().includes(load)

    def read(self, days: Calendar | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``days``."""
        return self._read(self._newest().folders_of(days))

    def load_of(self, name: str, rows: DataFrame) -> Load:
        """Resolve a delivery to its load. Identical rows map to the same load regardless of name.

        Reusing a load name for different rows is rejected.
        """
        return Load(
            DeliveryLog(self._folder).first_name(
                name, _align_to_schema(self._empty, rows)
            )
        )

    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        """Overwrite the whole table with ``rows``, unless ``load`` has already been applied."""
        base = self._newest()
        if not (load and base.includes(load)):
            self._commit(base, base.folders, self._filed(rows), [load] if load else [])

    def replace_days(
        self, days: Calendar, rows: DataFrame, loads: Sequence[Load] = ()
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows`` and record ``loads`` as applied."""
        base = self._newest()
        self._commit(base, base.folders_of(days), self._filed(rows), loads)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: CombineFn,
        load: Load,
        copy: bool = True,
    ) -> None:
        """Upsert ``rows`` once per load. ``combine`` reduces each key's existing and new rows.

        ``combine`` only receives keys present in ``rows``. Other existing rows are copied
        unchanged, without a shuffle unless the batch has too many keys to broadcast. The batch is
        read several times, so ``copy`` materialises it; Parquet-backed input doesn't need this.
        """
        base = self._newest()
        if base.includes(load):
            return
        rows = _align_to_schema(self._empty, rows)
        if not base.folders:
            self._commit(base, [], self._filed(combine(rows)), [load])
            return

        rows = materialise(rows) if copy else rows
        batch_keys_df, candidates_df = run_concurrently(
            self._spark,
            lambda: broadcast_if_small(rows.select(*keys).distinct()),
            lambda: self._may_match(base, rows, keys),
        )

        def join_batch_keys(df: DataFrame, how: str) -> DataFrame:
            return lookup(df, batch_keys_df, keys, how, nulls_match=True)

        affected_folders = base.folders
        if self._day_column:
            days = Calendar.of(
                rows.unionByName(join_batch_keys(candidates_df, "left_semi")),
                self._day_column,
            )
            affected_folders = base.folders_of(days)
        existing_df = self._read(affected_folders)
        merged_df = self._filed(
            combine(join_batch_keys(existing_df, "left_semi").unionByName(rows))
        )
        self._commit(
            base,
            affected_folders,
            join_batch_keys(existing_df, "left_anti").unionByName(merged_df),
            [load],
        )

    def append(self, rows: DataFrame, load: Load) -> None:
        """Append ``rows`` once per load, with no table scan. :meth:`replace` compacts the table."""
        base = self._newest()
        if not base.includes(load):
            self._commit(base, [], self._filed(rows), [load])

    def unused_folders(self) -> list[str]:
        """List obsolete data folders for an external retention job to delete."""
        latest = self._newest()
        in_progress_prefix = f"write={latest.number + 1}-"
        write_dirs = [
            w
            for w in self._folder.names_in("data")
            if not w.startswith(in_progress_prefix)
        ]
        folders = {
            name for write_dir in write_dirs for name in self._folders_in(write_dir)
        }
        return [
            f"{self._folder.path}/data/{name}"
            for name in sorted(folders - {*latest.folders})
        ]

    def _newest(self) -> _Version:
        """Return the latest version, listing manifests once and then only probing for the next."""
        if not self._last_seen:
            manifests = self._folder.names_in("versions")
            self._last_seen = (
                int(manifests[-1].removesuffix(".json")) if manifests else 0
            )
        while self._folder.exists(_version_file(self._last_seen + 1)):
            self._last_seen += 1
        if not self._last_seen:
            return _Version()
        return _Version(
            **json.loads(self._folder.read_text(_version_file(self._last_seen)))
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty
        root = f"{self._folder.path}/data"
        reader = self._spark.read.schema(self._empty.schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in folders)).select(
            *self._empty.columns
        )

    def _may_match(
        self, base: _Version, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Find candidate matches across all partitions, needed when the day is not in the key."""
        if self._day_column in (None, *keys):
            return self._empty
        return filter_to_key_range(rows, self._read(base.folders), keys[0])

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema and rebalance by day to avoid small files."""
        rows = _align_to_schema(self._empty, rows)
        day_column = self._day_column
        if day_column is None:
            return rows
        validated_df = rows.withColumn(
            day_column,
            coalesce(day_column, raise_error(f"{day_column} must not be null")),
        )
        return validated_df.hint("rebalance", day_column)

    def _commit(
        self,
        base: _Version,
        replaced_folders: Sequence[str],
        rows: DataFrame,
        loads: Sequence[Load],
    ) -> None:
        write_dir = f"write={base.number + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self._folder.path}/data/{write_dir}", partitionBy=self._day_column
        )
        obsolete = set(replaced_folders)
        version = _Version(
            base.number + 1,
            [folder for folder in base.folders if folder not in obsolete]
            + self._folders_in(write_dir),
            base.loads | {load.name: load.number for load in loads},
        )
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self._day_column:
            return [write_dir]
        return [
            f"{write_dir}/{name}" for name in self._folder.names_in(f"data/{write_dir}")
        ]


def _align_to_schema(empty_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Cast ``rows`` to the schema of ``empty_df``. Missing columns are null; extra ones raise."""
    aligned_df = empty_df.unionByName(rows, allowMissingColumns=True)
    if extra_columns := sorted(set(aligned_df.columns) - set(empty_df.columns)):
        raise ValueError(f"the table has no columns {', '.join(extra_columns)}")
    return aligned_df.to(empty_df.schema)


def _filter_partitions_by_day(folders: list[str], days: Calendar | None) -> list[str]:
    """Return the ``...=<day>`` partition folders matching ``days``, or all of them for ``None``."""
    if days is None:
        return folders
    requested_days = {day.isoformat() for day in days.days}
    return [name for name in folders if _parse_partition_day(name) in requested_days]


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
