"""Read folders of whole files into DataFrames, and extract archive tables to folders."""

import re
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import chain, count, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    sort_array,
    substr,
)

from mainstreet import arrow, storage
from mainstreet.runtime import (
    materialize,
    run_for_effect,
    get_shuffle_partitions,
    repartition_small_input,
    task_count,
)

# A file stream ignores files older than its `maxFileAge`, which defaults to one week.
UNLIMITED_FILE_AGE = "36500d"

# On a mounted disk Hadoop writes a checksum sidecar for each file. That doubles the file count,
# and makes a file unreadable if it is edited manually or its name contains a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# A folder with more entries than this is listed and read on the executors.
MAX_DIRECT_LISTING = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "is_folder": pa.bool_()})
_COPY_PREFIX = "copy-"
_WRITE_BUFFER_BYTES = 1 << 16
# The characters that Spark escapes in a partition folder's name, and the paths that it skips.
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIDDEN_PATH = r"(\A|/)(\.|_[^/=]*(/|\z))"


def read_files(
    spark: SparkSession, folder: str, names: Sequence[str] = ("*",)
) -> DataFrame:
    """Read ``folder`` recursively into ``file_path`` (relative), ``size_bytes`` and ``content``.

    Only non-empty files that match one of the glob patterns in ``names`` are read. Spark's native
    scan keeps every file's status on the driver, so large trees are listed and read on the
    executors instead.
    """
    folder = storage.qualify_path(spark, folder)
    if _try_list_on_driver(folder) is None:
        matching_files = _list_on_executors(spark, folder).filter(
            _should_read_file(names)
        )
        return with_contents(
            matching_files.repartition(get_shuffle_partitions(spark)), folder
        )
    files = _scan(spark.read, folder, names)
    hidden_files = _read_hidden_files(spark, folder, names)
    return (
        files
        if hidden_files is None
        else files.union(with_contents(hidden_files, folder))
    )


def watch_files(
    spark: SparkSession, folder: str, names: Sequence[str], copies: str
) -> DataFrame:
    """Stream files with the ``read_files`` schema, reading each once regardless of its age.

    Spark skips names that start with ``_`` or ``.``. These files appear in the stream under their
    original names once ``copy_hidden_files`` has copied them to the ``copies`` folder.
    """

    def read_stream(path: str) -> DataFrame:
        storage.make_folder(path := storage.qualify_path(spark, path))
        return _scan(
            spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE), path, names
        )

    original_name = substr("file_path", lit(len(_COPY_PREFIX) + 1))
    return read_stream(folder).union(
        read_stream(copies).withColumn("file_path", original_name)
    )


def copy_hidden_files(
    spark: SparkSession, folder: str, names: Sequence[str], copies: str
) -> None:
    """Copy the new files that Spark takes for hidden to names that ``watch_files`` sees."""
    folder = storage.qualify_path(spark, folder)
    if (hidden_files := _read_hidden_files(spark, folder, names)) is not None:
        copied = list_files(spark, copies).select(col("file_path").alias("copy"))
        candidates = hidden_files.withColumn(
            "copy", concat(lit(_COPY_PREFIX), "file_path")
        )
        unpack(
            with_contents(candidates.join(copied, "copy", "left_anti"), folder),
            "copy",
            copies,
        )


def _scan(reader, folder: str, names: Sequence[str]) -> DataFrame:
    glob = "{" + ",".join(names) + "}"
    files = reader.options(**NO_CHECKSUM_OPTIONS).load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=glob,
        recursiveFileLookup=True,
    )
    uri_prefix_pattern = "^[^/]*(//[^/]*)?"
    start = len(re.sub(uri_prefix_pattern, "", folder)) + 2
    return files.select(
        substr(regexp_replace("path", uri_prefix_pattern, ""), lit(start)).alias(
            "file_path"
        ),
        col("length").alias("size_bytes"),
        "content",
    )


def _should_read_file(names: Sequence[str]) -> Column:
    """Build the file filter for ``read_files``. In ``names``, ``*`` is a wildcard."""
    path = col("file_path")
    patterns = "|".join("[^/]*".join(map(re.escape, name.split("*"))) for name in names)
    is_skipped = (path.contains("/") & path.rlike(_HIDDEN_PATH)) | path.endswith(
        "._COPYING_"
    )
    return path.rlike(rf"(\A|/)({patterns})\z") & ~is_skipped & (col("size_bytes") > 0)


def _read_hidden_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame | None:
    """List matching top-level files that Spark treats as hidden, or return None if none exist."""

    def is_hidden(path: str) -> bool:
        is_skipped = path.startswith(("_", ".")) and "/" not in path
        return is_skipped and any(fnmatchcase(path, pattern) for pattern in names)

    @arrow_udf("boolean")
    def is_hidden_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(is_hidden, paths.to_pylist()), pa.bool_())

    if not any(is_hidden(name) for name, _ in storage.names(folder)):
        return None
    return list_files(spark, folder).filter(
        is_hidden_udf("file_path") & (col("size_bytes") > 0)
    )


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column by reading each ``file_path`` relative to ``folder``."""

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for path in paths.to_pylist():
                with storage.open_file(f"{folder}/{path}") as file:
                    yield pa.array([file.readall()], pa.binary())

    return files.withColumn("content", read_contents("file_path"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for all files under ``folder``, including empty ones.

    Large trees are traversed breadth-first. Tasks stream the entries of each folder, then the paths
    are repartitioned so that sizes are looked up in parallel. No file is opened.
    """
    folder = storage.qualify_path(spark, folder)
    paths = _try_list_on_driver(folder)
    return (
        _list_on_executors(spark, folder)
        if paths is None
        else stat_files(spark, folder, paths)
    )


def _try_list_on_driver(folder: str) -> list[str] | None:
    """List the files under ``folder``, or return None if it has too many entries for the driver."""
    entries = list(islice(_walk(folder), MAX_DIRECT_LISTING + 1))
    if len(entries) > MAX_DIRECT_LISTING:
        return None
    return [path for path, is_folder in entries if not is_folder]


def _list_on_executors(spark: SparkSession, folder: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = (
            entry
            for (path,) in arrow.to_rows(batches)
            for entry in _list_children(folder, path)
        )
        return arrow.to_batches(children, _ENTRY_SCHEMA)

    def get_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _get_file_sizes(folder, batch["file_path"].to_pylist()) for batch in batches
        )

    num_tasks = get_shuffle_partitions(spark)
    schema = "file_path string, is_folder boolean"
    # Use an Arrow table: a list of rows would start an extra Python worker pool on every executor.
    entries = level = spark.createDataFrame(
        pa.table([[""], [True]], schema=_ENTRY_SCHEMA)
    )
    while not (folders := level.filter("is_folder").select("file_path")).isEmpty():
        level = materialize(
            folders.repartition(num_tasks).mapInArrow(list_entries, schema)
        )
        entries = entries.union(level)
    files = entries.filter("not is_folder").repartition(num_tasks)
    # Materialize so that downstream Python steps don't each need an extra worker per task.
    return materialize(
        files.mapInArrow(get_sizes, "file_path string, size_bytes bigint").dropna()
    )


def stat_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for a few known ``paths`` under ``folder``."""
    return spark.createDataFrame(pa.table(_get_file_sizes(folder, paths))).dropna()


def _list_children(folder: str, path: str) -> Iterable[tuple[str, bool]]:
    prefix = path and f"{path}/"
    return (
        (prefix + name, is_folder)
        for name, is_folder in storage.names(f"{folder}/{path}")
    )


def _walk(folder: str, path: str = "") -> Iterator[tuple[str, bool]]:
    for child, is_folder in _list_children(folder, path):
        yield child, is_folder
        if is_folder:
            yield from _walk(folder, child)


def _get_file_sizes(folder: str, paths: Sequence[str]) -> pa.RecordBatch:
    sizes = pa.array(storage.sizes(folder, paths), pa.int64())
    return pa.record_batch(
        {"file_path": pa.array(paths, pa.string()), "size_bytes": sizes}
    )


def move_files(moves: DataFrame, source: str, target: str) -> None:
    """Move files between folders. Each row of ``moves`` holds relative source and target paths."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source_path, target_path in arrow.to_rows(batches):
            # An earlier attempt of this task may have moved the file already.
            if storage.is_file(path := storage.safe_join(source, source_path)):
                storage.move(path, storage.safe_join(target, target_path))
        yield from ()

    run_for_effect(moves.mapInArrow(move_partition, "path string"))


def write_lines(lines: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write one file per ``file_name`` to ``folder``, with its ``line`` values sorted by ``order``.

    A single task streams each file from a sort that can spill, so it need not fit in memory.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(arrow.to_rows(batches), itemgetter(0)):
            with storage.create(storage.safe_join(folder, name)) as file:
                with pa.BufferedOutputStream(file, _WRITE_BUFFER_BYTES) as stream:
                    stream.writelines(map(itemgetter(1), rows))
        yield from ()

    run_for_effect(
        lines.repartition(task_count(lines), "file_name")
        .sortWithinPartitions("file_name", *order)
        .select("file_name", col("line").cast("binary"))
        .mapInArrow(write_files, "path string")
    )


def write_parts(
    lines: DataFrame, folder: str, header: bytes, suffix: str, lines_per_file: int
) -> None:
    """Write sorted ``lines`` as numbered part files in a ``<column>=<value>`` folder per partition.

    The last column holds the line as bytes, and the others are partition columns. Once all files
    are staged, tasks move them to their final paths. In each written partition, existing files that
    are not overwritten are hidden by renaming them to ``.<name>.superseded-<tag>``.

    Spark's native writer would move the partitions sequentially on the driver and, on a mounted
    disk, spawn a process for every folder and file.
    """
    folder = storage.qualify_path(lines.sparkSession, folder)
    with storage.staging_folder(folder) as staging:
        staged = materialize(_stage_parts(lines, staging, header, lines_per_file))
        partitions = staged.repartition(task_count(staged), "partition").groupBy(
            "partition"
        )
        parts = partitions.agg(sort_array(collect_list("part")).alias("parts"))
        _publish_parts(parts, staging, folder, suffix)


def _stage_parts(
    lines: DataFrame, staging: str, header: bytes, lines_per_file: int
) -> DataFrame:
    """Stage files and return each ``partition`` folder and ``part`` path (sorts in line order)."""
    partition_cols = lines.columns[:-1]
    schema = pa.schema({"partition": pa.string(), "part": pa.string()})

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        attempt_id = f"{TaskContext.get().partitionId():09d}-{uuid4().hex}"
        part_counter = count()
        for partition_values, partition_rows in groupby(rows, lambda row: row[:-1]):
            line_iter = map(itemgetter(-1), partition_rows)
            for first_line in line_iter:
                part = f"{attempt_id}/{next(part_counter):09d}{storage.STAGED_SUFFIX}"
                with storage.create(f"{staging}/{part}") as file:
                    with pa.BufferedOutputStream(file, _WRITE_BUFFER_BYTES) as stream:
                        stream.writelines(
                            chain(
                                (header, first_line),
                                islice(line_iter, lines_per_file - 1),
                            )
                        )
                yield "/".join(
                    map(_partition_name, partition_cols, partition_values)
                ), part

    def stage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow.to_batches(write_files(arrow.to_rows(batches)), schema)

    return lines.mapInArrow(stage_batches, "partition string, part string")


def _partition_name(column: str, value: str | None) -> str:
    escaped = _CHARS_TO_ESCAPE.sub(
        lambda match: f"%{ord(match[0]):02X}", value or storage.EMPTY_PARTITION
    )
    return f"{column}={escaped}"


def _publish_parts(parts: DataFrame, staging: str, folder: str, suffix: str) -> None:
    tag = uuid4().hex[:8]

    def publish_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition, staged in arrow.to_rows(batches):
            target = storage.safe_join(folder, partition)
            parts_by_name = {
                f"part-{index:05d}{suffix}": part for index, part in enumerate(staged)
            }
            for name, is_folder in list(storage.names(target)):
                if (
                    name.endswith(suffix)
                    and name not in parts_by_name
                    and not is_folder
                ):
                    storage.move(
                        f"{target}/{name}", f"{target}/.{name}.superseded-{tag}"
                    )
            for name, part in parts_by_name.items():
                # An earlier attempt of this task may have moved the file already.
                if storage.is_file(path := f"{staging}/{part}"):
                    storage.move(path, f"{target}/{name}")
        yield from ()

    run_for_effect(parts.mapInArrow(publish_partitions, "path string"))


def unpack(archive: DataFrame, path: Column | str, folder: str) -> str:
    """Write each row's ``content`` to ``path`` under ``folder`` and return the qualified folder."""
    folder = storage.qualify_path(archive.sparkSession, folder)
    storage.make_folder(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in arrow.to_rows(batches):
            with storage.create(storage.safe_join(folder, name)) as stream:
                stream.write(content)
        yield from ()

    files = archive.select(path, col("content").cast("binary")).toDF("path", "content")
    run_for_effect(
        repartition_small_input(files, "path").mapInArrow(write_files, "path string")
    )
    return folder
