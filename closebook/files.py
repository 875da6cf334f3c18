"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = (".", "_")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a DataFrame, including empty files.

    Wraps ``inputFiles()`` in a DataFrame. The list stays in the JVM, which avoids fetching each
    file name over Py4J.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


class Folder:
    """A directory on a Hadoop file system. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(name))

    def is_folder(self, name: str = ".") -> bool:
        """Return whether ``name`` is an existing directory."""
        return self._system.isDirectory(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return a directory's sorted non-hidden entries, or an empty list if it doesn't exist."""
        return sorted(self._entries(name))

    def any_name_in(self, name: str) -> str | None:
        """Return an arbitrary non-hidden entry of a directory, or None if it has none."""
        return next(self._entries(name), None)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists.

        The existence check is not atomic on every file system, so a directory must have only one
        writer at a time.
        """
        temp_path = self._at(f"{name}/../_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _entries(self, name: str) -> Iterator[str]:
        statuses = (
            self._system.listStatus(self._at(name)) if self.is_folder(name) else ()
        )
        names = (status.getPath().getName() for status in statuses)
        return (entry for entry in names if not entry.startswith(_HIDDEN_PREFIXES))

    def _at(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
