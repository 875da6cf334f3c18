"""Spark catalog tables with identical bucketing, so that joins between them avoid a shuffle.

Each publish writes new Parquet files, followed by a small manifest describing that version.
A session without a metastore registers the latest version at startup.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct

from closebook.files import Folder
from closebook.functions import as_column, quoted
from closebook.session import run_concurrently

ROWS_PER_BUCKET = 5_000_000

_VERSIONS_DIR = "editions"


class PublishedTables:
    """Tables stored under ``path`` and registered as ``<database>.<name>``. Single writer only.

    They are external tables, so replacing one deletes no data and running queries can finish.
    """

    def __init__(self, spark: SparkSession, path: str, database: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._database = quoted(database)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        key_cols: Sequence[str],
        buckets: int | None = None,
    ) -> dict[str, DataFrame]:
        """Write a full snapshot of the tables as a new version and :meth:`attach` it.

        All tables are bucketed by ``key_cols`` into the same number of ``buckets``, sized for the
        largest table by default. Files are sorted by the key, enabling data skipping for filters
        on its first column. The previous version stays current until every table is written.
        """
        buckets = buckets or self._buckets_for(tables)
        self._create_database()
        writes = [
            partial(self._write, name, df, key_cols, buckets)
            for name, df in tables.items()
        ]
        table_metadata = dict(zip(tables, run_concurrently(self._spark, *writes)))
        version = max(map(int, self._editions()), default=0) + 1
        manifest = {"key": list(key_cols), "buckets": buckets, "tables": table_metadata}
        self._folder.create_text(
            f"{_VERSIONS_DIR}/{version:010}.json", json.dumps(manifest)
        )
        return self.attach()

    def attach(self) -> dict[str, DataFrame]:
        """Register the latest version's tables in the session catalog and return them by name."""
        manifest = self._newest()
        key_sql = ", ".join(map(quoted, manifest["key"]))
        self._create_database()
        for name, table in manifest["tables"].items():
            self._forget(name)
            self._spark.sql(
                f"""CREATE TABLE {self._full(name)} ({table["columns"]}) USING parquet
                    CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {manifest["buckets"]} BUCKETS
                    LOCATION {self._location(table["folder"])}"""
            )
        return {
            name: self._spark.table(self._full(name)) for name in manifest["tables"]
        }

    def unused_folders(self) -> list[str]:
        """List data directories the latest version doesn't use, for a retention job to delete."""
        referenced_dirs = {
            table["folder"] for table in self._newest()["tables"].values()
        }
        data_dirs = (f"data/{name}" for name in self._folder.names_in("data"))
        return [
            f"{self._folder.path}/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _write(
        self, name: str, df: DataFrame, key_cols: Sequence[str], buckets: int
    ) -> dict:
        """Write a table using one task per bucket, or several for a bucket skewed by a hot key.

        Spark only supports bucketing for catalog tables, so the write goes through a staging table.
        """
        staging_table = f"{name}_{uuid.uuid4().hex}"
        bucket_id = pmod(F.hash(*map(as_column, key_cols)), lit(buckets))
        (
            df.select(struct("*").alias("row"), bucket_id.alias("bucket"))
            .hint("rebalance", "bucket")
            .select("row.*")
            .write.bucketBy(buckets, *key_cols)
            .sortBy(*key_cols)
            .saveAsTable(
                self._full(staging_table),
                "parquet",
                path=f"{self._folder.path}/data/{staging_table}",
            )
        )
        schema_ddl = self._spark.table(self._full(staging_table)).schema.toDDL()
        self._forget(staging_table)
        return {"folder": f"data/{staging_table}", "columns": schema_ddl}

    def _buckets_for(self, tables: Mapping[str, DataFrame]) -> int:
        conf = self._spark.conf
        max_rows = max(
            run_concurrently(self._spark, *(df.count for df in tables.values()))
        )
        buckets = max(
            max_rows // ROWS_PER_BUCKET + 1,
            int(conf.get("spark.sql.shuffle.partitions")),
        )
        return min(buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))

    def _forget(self, name: str) -> None:
        """Drop an external table if it exists. Raise for a managed table to protect its files."""
        catalog = self._spark.catalog
        table = self._full(name)
        if not catalog.tableExists(table):
            return
        if catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not a published table")
        self._spark.sql(f"DROP TABLE {table}")

    def _create_database(self) -> None:
        location = self._location("managed")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
        )

    def _editions(self) -> list[str]:
        return [
            name.removesuffix(".json") for name in self._folder.names_in(_VERSIONS_DIR)
        ]

    def _newest(self) -> dict:
        if not (versions := self._editions()):
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        return json.loads(
            self._folder.read_text(f"{_VERSIONS_DIR}/{versions[-1]}.json")
        )

    def _full(self, name: str) -> str:
        return f"{self._database}.{quoted(name)}"

    def _location(self, subdir: str) -> str:
        """Return the path of ``subdir`` as a SQL string literal, which uses JSON-style escaping."""
        return json.dumps(f"{self._folder.path}/{subdir}", ensure_ascii=False)
