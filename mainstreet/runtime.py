"""Spark session setup and shared scratch space for intermediate tables."""

import atexit
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from mainstreet import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Unless this is set, Spark launches one file listing task per city folder or file.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# These jobs run many short stages, so keep planning and code generation overhead low.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Input size thresholds in bytes: the maximum that one task can safely handle, Spark's minimum scan
# split size, and the minimum partition size for `repartition_small_input`.
_MOST_FOR_ONE_TASK = 64 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 32 << 10

_run_folders: dict[str, str] = {}
_tracked_folders: ContextVar[list[str]] = ContextVar("noted_folders")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("mainstreet")
    spark = builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism,
        # Streaming state holds previously seen IDs, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    submitted_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Override session settings that have no per-operation option, and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that all executors can access, deleted on process exit."""
    shared_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_root = tempfile.gettempdir()
    if shared_root not in _run_folders:
        _run_folders[shared_root] = _make_run_folder(
            storage.qualify_path(spark, shared_root)
        )
    folder = f"{_run_folders[shared_root]}/{prefix}-{uuid4().hex[:12]}"
    _tracked_folders.get([]).append(folder)
    return folder


class Scratch:
    """Tracks scratch folders allocated inside a ``with`` block so they can be deleted early."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        self._token = _tracked_folders.set(self._folders)
        return self

    def __exit__(self, *_) -> None:
        _tracked_folders.reset(self._token)
        _tracked_folders.get([]).extend(self._folders)

    def free(self) -> None:
        """Delete the tracked folders. DataFrames backed by them must no longer be used."""
        for filesystem, path in map(storage.locate, self._folders):
            with suppress(OSError):
                filesystem.delete_dir(path)


def _make_run_folder(shared_root: str) -> str:
    folder = f"{shared_root}/mainstreet-{uuid4().hex}"
    filesystem, path = storage.locate(folder)
    filesystem.create_dir(path)

    @atexit.register
    def delete_run_folder() -> None:
        with suppress(OSError):
            filesystem.delete_dir(path)

    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the qualified ``output`` path, or a scratch folder if none is given."""
    return (
        storage.qualify_path(spark, output)
        if output
        else scratch_folder(spark, "output")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    The result survives executor loss, supports column pruning, and has a known size that Spark
    uses to decide whether to broadcast it.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_for_effect(rows: DataFrame) -> None:
    """Force full evaluation of ``rows`` and discard the result."""
    rows.write.format("noop").mode("append").save()


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Catalyst pushes down a filter on a regular column by inlining the column's expression once per
    reference. It cannot push a filter past the generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the session's broadcast threshold.

    A single task can handle that much data, so skew handling would only add stages.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_input_bytes(rows) <= min(threshold, _MOST_FOR_ONE_TASK)


def task_count(rows: DataFrame) -> int:
    """Return the write task count for ``rows``: one per shuffle partition, or per core if small."""
    spark = rows.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small(rows)
        else get_shuffle_partitions(spark)
    )


def repartition_small_input(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition an input before expensive work if its scan is too small to use all cores.

    Larger inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_input_bytes(rows)
    if (
        not _MIN_PARTITION_BYTES
        <= size_bytes
        < min(num_cores * _MIN_SPLIT_BYTES // 2, _MOST_FOR_ONE_TASK)
    ):
        return rows
    return rows.repartition(
        min(num_cores, size_bytes // _MIN_PARTITION_BYTES + 1), *partition_by
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the source table sizes of ``rows``. Spark reports unknown sizes as the maximum value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
