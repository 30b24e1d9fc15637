"""Spark session setup, the shared checkpoint directory, and helpers to cache or materialize intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum number of values in an IN filter used for data skipping.
MAX_IN_LIST_VALUES = 100
# Target number of cached rows per task for a lightweight scan.
ROWS_PER_TASK = 1_000_000

# Settings tuned for these jobs that can be changed at runtime.
QUERY_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached batch, so that it is written as only a few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Check every IN-list value against Parquet page statistics, not just the list's min and max.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_VALUES),
}

# Rows compress to a few bytes each, so Spark's default partition sizes would leave most cores idle in local mode.
LOCAL_MODE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("marketspark").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding any that are already set.

    These only affect performance. Jobs do not apply them automatically, so call this if you build your own session.
    """
    for key, value in (
        QUERY_SETTINGS | (LOCAL_MODE_SETTINGS if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketspark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, so the data survives executor loss and the planner knows its size."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def coalesce_by_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame to one partition per core, or a multiple of that for a large ``row_count``.

    A cache retains every shuffle partition, however small, so each scan would otherwise launch a task for each one.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        num_cores * max(1, math.ceil(row_count / (num_cores * ROWS_PER_TASK)))
    )
