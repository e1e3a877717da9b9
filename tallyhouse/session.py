"""Spark session setup, checkpointing to shared storage, and partition sizing helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Tuning for this workload. Every job also runs with Spark's defaults.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Streaming state never expires in these jobs, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads and streams cycle through more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each expression's call site makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the Spark context if necessary.

    ``spark.checkpoint.dir`` must be accessible to every executor. If no directory is configured,
    local mode falls back to a temporary one and any other mode raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a scan, based on file sizes. Reads no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a scan's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half the cores would be idle."""
    return (
        df.rdd.getNumPartitions() * 2 <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too few splits to parallelise costly per-row work.

    A large table already has enough splits and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if has_few_splits(df) else df


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts and aggregations."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions for sorting or grouping ``df``. Triggers a count.

    Spark sizes partitions by compressed bytes, so repetitive rows can exhaust a task's memory.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(
        math.ceil(df.count() / (num_cores * get_rows_per_task(spark))), 1
    )
