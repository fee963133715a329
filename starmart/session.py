"""Session defaults, the cluster's shared folder, reliable checkpoints and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Python workers and the JVM each buffer entire Arrow batches off-heap.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

DEFAULT_SETTINGS = {
    **SMALL_ARROW_BATCHES,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Required for jobs that run in separate processes: Spark's default catalog is in-memory only.
PERSISTENT_CATALOG = {"spark.sql.catalogImplementation": "hive"}

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("starmart").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        active_dir = sc.getCheckpointDir()
        folder = configured_dir or active_dir
        if folder is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="starmart-")
        if active_dir is None:
            sc.setCheckpointDir(folder)
    return (configured_dir or sc.getCheckpointDir() or folder).rstrip("/")


def unique_name(prefix: str) -> str:
    """Return an identifier that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for stored state: one per shuffle partition, or per core if local."""
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in a scan or a checkpoint."""
    return rows.rdd.getNumPartitions()


def ensure_parallelism(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the scan has too few partitions to keep them busy.

    Intended for small but compute-heavy inputs, such as packed JSON or rows that are about to fan
    out. Pass the original ``scan`` if ``rows`` includes a join, because getting the partition
    count of a join would execute it.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = get_partition_count(rows if scan is None else scan)
    return rows if num_partitions * 2 > num_cores else rows.repartition(num_cores)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet. Use it for state carried between iterations.

    A checkpoint retains its plan's size estimate, which every join squares. After about twenty
    iterations, the optimizer would be computing with numbers millions of digits long. Reading
    from Parquet resets the estimate to the actual file size.
    """
    path = scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few items, so small jobs use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
