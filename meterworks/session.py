"""Spark session configuration, the shared work directory, and concurrent job execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterworks import storage
from meterworks.errors import InvalidConfiguration

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Target uncompressed bytes per task for aggregations and sorts.
BYTES_PER_TASK = "spark.meterworks.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 64 * 2**20

REQUIRED_SETTINGS = {
    # Every timestamp in the tables is UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream; see lookup_join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Merge session windows locally before the shuffle, so a job with many events does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A backlog opens many windows at once, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Write a month of daily partitions concurrently instead of sorting a task's rows by day first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("meterworks").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles Spark cannot coalesce. Local mode needs at most one per core."""
    configured_count = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(configured_count, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else configured_count
    )


def get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_TASK, str(DEFAULT_BYTES_PER_TASK)))


def get_partition_count_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return a partition count that fits `size_bytes` of data with at most `BYTES_PER_TASK` per partition."""
    return max(
        get_fixed_partition_count(spark),
        math.ceil(size_bytes / get_bytes_per_task(spark)),
    )


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily use `count` shuffle partitions for queries planned inside the block."""
    original_count = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_count)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="meterworks-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise InvalidConfiguration(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, so they survive executor loss.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics, so it broadcasts
    the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = make_work_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently and return their results. All jobs finish before any failure is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
