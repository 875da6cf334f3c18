"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "CLOSEBOOK_LOCAL_DIR"
MAX_CONCURRENT_ACTIONS = 8

# Performance and housekeeping settings only; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "closebook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. A single-machine session without it takes the folder in the variable
    ``CLOSEBOOK_LOCAL_DIR``, or else its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/closebook/{job_name}-{uuid.uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that multiple steps can reuse it.

    Unlike a cache, a checkpoint survives executor loss and truncates the lineage of downstream
    plans.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def stage(df: DataFrame, date_col: str | None = None) -> DataFrame:
    """Stage ``df`` as Parquet in the shared directory, partitioned by ``date_col`` if given.

    Unlike a checkpoint, the staged data has size statistics and supports partition pruning.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "staged")
    (
        df.hint("rebalance", date_col).write.partitionBy(date_col)
        if date_col
        else df.write
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't idle the cluster."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
