"""Base class for streaming tables.

Records must be accepted however late they arrive, so no watermark could evict rows from a state
store. The target table holds the state instead: each micro-batch is aggregated and merged into it,
and the batch id is committed with the data. A batch replayed after a restart is therefore a no-op.

Only the keys present in a batch are re-aggregated. Current-state tables copy their other rows
unchanged, while history tables rewrite only the affected day partitions or just append the batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.files import Folder
from closebook.session import new_run_dir
from closebook.sinks.tables import Load
from closebook.sources.books import stream_table
from closebook.sources.inbox import InboxStream

Source = DataFrame | InboxStream


class LiveTable(ABC):
    """A table stored under ``path`` and updated incrementally from the ``source`` table.

    The streaming checkpoint is also under ``path``, so the two must be moved or reset together.
    """

    source: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Filter and project source rows. Runs on the stream to allow pushdown to the scan."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, load: Load) -> None:
        """Merge one micro-batch of prepared rows. Idempotent for a given load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def start(self, stream: Source, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if omitted."""
        contents = Folder(self.spark, self.path).names_in(".")
        if contents and "checkpoint" not in contents:
            raise ValueError(
                f"{self.path} has lost its checkpoint; rebuild it in a new folder"
            )
        checkpoint_dir = f"{self.path}/checkpoint"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load = Load("stream", batch_id)
            if isinstance(stream, InboxStream):
                batch_df = self.prepare(
                    stream.with_empty_files(batch_df, f"{self.path}/empty", load)
                )
            self.absorb(batch_df, load)

        stream_df = (
            stream.rows if isinstance(stream, InboxStream) else self.prepare(stream)
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()

    def catch_up(self, stream: Source) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(stream).awaitTermination()
        return self.read()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build a new table by streaming the entire source table from ``data_dir``."""
        table = cls(spark, new_run_dir(spark, cls.__name__))
        return table.catch_up(stream_table(spark, data_dir, cls.source))
