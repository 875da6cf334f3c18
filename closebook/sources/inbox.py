"""Read a landing folder into the schema of the ``inbox_files`` table.

Spark's scan skips empty files. They are added by name, with a null arrival time, so that loads
can report them as invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    unix_micros,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from closebook.files import Folder, list_input_files
from closebook.functions.times import time_at_micros
from closebook.operators.picks import first_per_key
from closebook.operators.reshape import union_by_name
from closebook.sinks.tables import Load, VersionedTable
from closebook.sources.books import create_file_stream_reader
from closebook.sources.schemas import SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BOM_PATTERN = r"\A\x{FEFF}"
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(//[^/]*)?"


def read_inbox(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read one row per file under ``folder``, named ``prefix`` plus its relative path.

    For example, pass ``prefix="broker/"`` for a folder that contains only broker statements.
    """
    root = Folder(spark, folder).path
    files_df = _load_binary_files(spark.read, root)
    return union_by_name(
        _to_inbox_rows(files_df, root, prefix),
        _find_empty_files(files_df, root, prefix),
    )


@dataclass(frozen=True)
class InboxStream:
    """A stream that ingests each new file in a folder once. ``rows`` holds the non-empty files.

    Files must arrive atomically, e.g. by rename. A file first seen empty is not read again.
    """

    rows: DataFrame
    root: str
    prefix: str

    def with_empty_files(
        self, batch_df: DataFrame, state_dir: str, load: Load
    ) -> DataFrame:
        """Return a micro-batch of ``rows`` plus any empty files not emitted in an earlier batch.

        They are first saved to a state table under ``state_dir``, so a retry sees the same files.
        """
        spark = batch_df.sparkSession
        state_table = VersionedTable(
            spark, state_dir, f"{SCHEMAS['inbox_files']}, batch bigint"
        )
        empty_files_df = _find_empty_files(
            _load_binary_files(spark.read, self.root), self.root, self.prefix
        )
        seen_df = union_by_name(
            state_table.read(), empty_files_df.withColumn("batch", lit(load.number))
        )
        state_table.replace(first_per_key(seen_df, ["file_name"], ["batch"]), load)

        state_df = state_table.read()
        new_empty_files_df = state_df.where(col("batch") == load.number).drop("batch")
        return union_by_name(
            batch_df.join(state_df, "file_name", "left_anti"), new_empty_files_df
        )


def stream_inbox(spark: SparkSession, folder: str, prefix: str = "") -> InboxStream:
    """Create the streaming equivalent of :func:`read_inbox`, as the source for a live table."""
    root = Folder(spark, folder).path
    return InboxStream(
        _to_inbox_rows(
            _load_binary_files(create_file_stream_reader(spark), root), root, prefix
        ),
        root,
        prefix,
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    return reader.load(
        root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _find_empty_files(files_df: DataFrame, root: str, prefix: str) -> DataFrame:
    """Find the input files that produce no row in the scan, without reading file contents."""
    # A plus sign is literal in a URI, so escape it to stop url_decode turning it into a space.
    path = url_decode(replace("uri", lit("+"), lit("%2B"))).alias("path")
    listed_df = (
        list_input_files(files_df)
        .select(path)
        .unionByName(files_df.limit(0), allowMissingColumns=True)
    )
    non_empty_df = _to_inbox_rows(files_df, root, prefix).select("file_name")
    return _to_inbox_rows(listed_df, root, prefix).join(
        non_empty_df, "file_name", "left_anti"
    )


def _to_inbox_rows(files_df: DataFrame, root: str, prefix: str) -> DataFrame:
    path, root_path = (
        regexp_replace(p, _SCHEME_AND_HOST_PATTERN, "") for p in ("path", lit(root))
    )
    content = coalesce(col("content").cast("string"), lit(""))
    return files_df.select(
        concat(lit(prefix), substr(path, length(root_path) + 2)).alias("file_name"),
        time_at_micros(unix_micros("modificationTime")).alias("arrived_at"),
        regexp_replace(content, _BOM_PATTERN, "").alias("content"),
    )
