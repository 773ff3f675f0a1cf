"""Spark session utilities: configuration, partition sizing, shared storage, checkpointing and concurrent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")

# Approximate ratio of in-memory size (while hashing or sorting) to on-disk Parquet size.
_MEMORY_EXPANSION_FACTOR = 16
# Approximate minimum in-memory size of a row, however narrow it is and however well it compresses.
_ROW_BYTES_IN_MEMORY = 256
# Worst case of one bit per row. The count job is skipped if even this density would need no extra tasks.
_MAX_ROWS_PER_BYTE = 8


def build_session(
    app_name: str = "gridtally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the CLI. On a cluster, ``spark-submit`` sets the master and resources."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column costs several JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A control run overflows the default codegen cache, and isolated sessions do not share generated classes.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def build_local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local-mode Spark settings, tuned so that even tables of a few megabytes use every core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Spark re-renders the query plan after every stage, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total input file size from plan statistics, without running a job. Very large if unknown."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def bounded_partitions(rows: DataFrame) -> int | None:
    """Return a shuffle partition count that keeps per-task memory bounded as ``rows`` grows.

    Spark coalesces partitions by compressed size and never exceeds the configured count. The returned count limits
    each task to about ``spark.sql.files.maxPartitionBytes`` in memory, and is never below the session's setting.
    None defers to Spark, either because one task per core is enough or because no file size is available.

    The estimate uses file size to account for wide rows and row count to account for highly compressible ones.
    Counting triggers a job, which reads only the footers of an unfiltered Parquet table.
    """
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    task_bytes = _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    memory_budget = task_bytes * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    if source_bytes * _MAX_ROWS_PER_BYTE * _ROW_BYTES_IN_MEMORY <= memory_budget:
        return None
    if (
        source_bytes >= _get_conf_bytes(spark, "spark.sql.defaultSizeInBytes")
        or not rows.inputFiles()
    ):
        return None
    in_memory_bytes = max(
        source_bytes * _MEMORY_EXPANSION_FACTOR, rows.count() * _ROW_BYTES_IN_MEMORY
    )
    if in_memory_bytes <= memory_budget:
        return None
    return max(math.ceil(in_memory_bytes / task_bytes), get_shuffle_partitions(spark))


def scoped_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Apply :func:`bounded_partitions` to every shuffle in a ``with`` block, so join inputs are co-partitioned."""
    partitions = bounded_partitions(rows)
    return session_settings(
        rows.sparkSession,
        {"spark.sql.shuffle.partitions": partitions} if partitions else {},
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        folder = tempfile.mkdtemp(prefix="gridtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/gridtally/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate results written within a ``with`` block and delete them on exit.

    DataFrames built in the block may depend on those results, so write or collect them before it exits.
    """
    token = _SCRATCH_FOLDERS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, cleaned up by the enclosing :func:`scratch_space`, if any."""
    path = new_shared_path(spark, "scratch")
    _SCRATCH_FOLDERS.get([]).append(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so the data survives executor loss, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _SCRATCH_FOLDERS.get([]).append(
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, enabling column pruning and accurate size statistics."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
