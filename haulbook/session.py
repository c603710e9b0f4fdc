"""Spark session configuration and the shared working directory for intermediate results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# When set, the checkpoint subdirectory that holds all intermediate output of the running job.
JOB_FOLDER = "haulbook.job.folder"

# Approximate maximum number of compressed bytes a task reads inside :func:`small_tasks`.
TASK_BYTES = 8 << 20

# Spark's size estimate exceeds this threshold for tables without statistics.
_UNKNOWN_BYTES = 1 << 50

SETTINGS = {
    # The joins rely on adaptive query execution (AQE) to split hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark otherwise averages block sizes, which hides the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The report alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each expression triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A task holds several copies of each Arrow batch for Python, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Streaming queries keep state for every shipment and trip, so store it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "haulbook") -> SparkSession:
    """Return a session configured with :data:`SETTINGS`. Job results do not depend on them.

    Master, memory and partition counts are left to ``spark-submit`` and the cluster defaults.
    """
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, original_value in original_values.items():
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def cap_size_settings(
    spark: SparkSession, size: int, *names: str
) -> AbstractContextManager[None]:
    """Temporarily cap the named size settings at ``size`` bytes, using :func:`settings`."""

    def get_setting_bytes(name: str) -> int:
        number, unit = re.match(
            r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or "b")

    return settings(
        spark, {name: size for name in names if get_setting_bytes(name) > size}
    )


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[None]:
    """Temporarily cap task size and scale the shuffle partition count with the size of ``source``.

    Spark sizes tasks by compressed bytes, but narrow rows expand 20x or more when sorted or
    grouped by a nearly unique key. Unlike repartitioning by that key, this still allows map-side
    aggregation of hot keys and skew splitting in joins.
    """
    spark = source.sparkSession
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = spark.conf.get(
        initial_partitions_key, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    )
    num_partitions = max(int(configured_partitions), small_task_count(source))
    with cap_size_settings(spark, TASK_BYTES, *size_keys), settings(
        spark, {initial_partitions_key: num_partitions}
    ):
        yield


def small_task_count(source: DataFrame) -> int:
    """Estimate the number of small tasks needed to shuffle ``source``; 0 if its size is unknown."""
    size_bytes = _estimate_size_bytes(source)
    # Shuffle data is about four times the size of the same rows in Parquet.
    return 4 * size_bytes // TASK_BYTES if size_bytes < _UNKNOWN_BYTES else 0


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(source: DataFrame) -> int:
    """Estimate the task count for a stage that is expensive relative to its input, ``source``.

    AQE sizes tasks by input bytes, so it would coalesce such a stage into too few partitions.
    Use one task per megabyte, at least one per core, capped at the session's shuffle partitions.
    """
    spark = source.sparkSession
    size_mb = _estimate_size_bytes(source) >> 20
    target_tasks = max(spark.sparkContext.defaultParallelism, size_mb)
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    Their jobs inherit the caller's job group. Results are returned in step order. An exception is
    raised only after all steps have finished, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


class MissingSharedStorageError(RuntimeError):
    """Raised when a cluster session has no working directory that all executors can access."""


def generate_work_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session that has no checkpoint folder works under its warehouse. On a cluster that must be on
    shared storage: executors would each write to their own disk, and rows would go missing.
    """
    dir_name = f"{purpose}-{uuid.uuid4().hex}"
    if job_dir := spark.conf.get(JOB_FOLDER, None):
        return f"{job_dir}/{dir_name}"
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        is_local = spark.sparkContext.master.startswith("local")
        if not is_local and urlsplit(warehouse_dir).scheme in ("", "file"):
            raise MissingSharedStorageError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = f"{warehouse_dir.rstrip('/')}/work.checkpoints"
    return f"{shared_dir.rstrip('/')}/haulbook/{dir_name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new table on shared storage, under ``folder`` if given, and read it back.

    The result is computed once, survives executor loss, and gives the planner accurate size
    statistics for choosing broadcast joins.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else generate_work_path(df.sparkSession, "stage")
    )
    return write_table(df, path)


def condense(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Coalesce and :func:`materialize` ``df``, with at most one file per core or input megabyte.

    This avoids small files in iterative algorithms: wherever AQE does not coalesce partitions,
    their shrinking tables would otherwise be written as one tiny file per shuffle partition.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_sizes = (
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )
    input_mb = sum(int(str(size)) for size in leaf_sizes) >> 20
    max_files = max(
        df.sparkSession.sparkContext.defaultParallelism, min(input_mb, 2**31 - 1)
    )
    return materialize(df.coalesce(max_files), folder)
