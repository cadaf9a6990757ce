"""Parquet tables that are updated in batches and remain readable if a job fails mid-write.

Each batch is written to its own folder and then published by a single small commit record. Data
is never modified in place or deleted. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mainstreet import storage
from mainstreet.operators.skew import salted_join

# The partition column that identifies a row's batch. Later batches sort higher.
VERSION_COLUMN = "commit_version"
KEY_BUCKETS = 16

_BUCKET_COLUMN = "key_bucket"


class Commit(NamedTuple):
    """A table's active paths, its schema, and the number of batches in each path."""

    paths: list[str]
    schema: dict | None = None
    sizes: Sequence[int] = ()


class CommitLog:
    """Numbered commit records in ``<folder>/_commits``. The latest one lists the active paths."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = storage.qualify_path(spark, folder)
        self._listed: list[str] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the log's file listing within the block. The sole writer may still commit."""
        previous_listing, self._listed = self._listed, self._names()
        try:
            yield
        finally:
            self._listed = previous_listing

    def head(self) -> Commit:
        if not (names := self._names()):
            return Commit([])
        with storage.open_file(f"{self.folder}/_commits/{names[-1]}") as commit_file:
            return Commit(**json.load(commit_file))

    def batches(self) -> list[str]:
        return [
            unquote(name.partition("-")[2].removesuffix(".json"))
            for name in self._names()
        ]

    def has(self, batch_id: str) -> bool:
        return batch_id in self.batches()

    def count(self) -> int:
        return len(self._names())

    def new_version(self) -> str:
        """Return a version folder name not used by any previous attempt, committed or not."""
        return f"{self.count():08d}-{uuid4().hex[:8]}"

    def commit(self, batch_id: str, snapshot: Commit) -> None:
        names = self._names()
        name = f"{len(names):08d}-{quote(batch_id, '')}.json"
        with storage.create(f"{self.folder}/_commits/{name}") as commit_file:
            commit_file.write(json.dumps(snapshot._asdict(), indent=1).encode())
        names.append(name)

    def superseded(self) -> list[str]:
        """Return the subfolders with no active data. They are safe to delete between runs."""
        active_folders = {
            "_commits",
            *(path.partition("/")[0] for path in self.head().paths),
        }
        folders = {
            entry.base_name
            for entry in storage.list_entries(self.folder)
            if not entry.is_file
        }
        return [f"{self.folder}/{name}" for name in sorted(folders - active_folders)]

    def _names(self) -> list[str]:
        if self._listed is not None:
            return self._listed
        entries = storage.names(f"{self.folder}/_commits")
        return sorted(name for name, _ in entries if name.endswith(".json"))


class _BaseTable:
    """Base class for snapshot and merge tables. Partition columns are never null."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.log = CommitLog(spark, folder)
        self._spark = spark
        self._partition_by = partition_by

    def exists(self) -> bool:
        return self.log.count() > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first batch."""
        if not self.exists():
            self.log.commit("create", Commit([], schema.jsonValue()))

    def _write(self, df: DataFrame) -> str:
        version_dir = f"{VERSION_COLUMN}={self.log.new_version()}"
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self.log.folder}/{version_dir}"
        )
        return version_dir

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"nothing is committed in {self.log.folder}")
        schema = StructType.fromJson(self.log.head().schema).add(
            VERSION_COLUMN, "string"
        )
        reader = self._spark.read.schema(schema).option("basePath", self.log.folder)
        df = reader.parquet(*(f"{self.log.folder}/{path}" for path in paths))
        # Spark reads empty-string partition values back as null.
        return df.select(schema.names).fillna("", list(self._partition_by))


class SnapshotTable(_BaseTable):
    """A table that each batch overwrites, either in full or by partition on a single column."""

    def read(self) -> DataFrame:
        return self._scan(self.log.head().paths).drop(VERSION_COLUMN)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions whose values appear in ``df``, pruning the rest."""
        return self.read().filter(
            col(*self._partition_by).isin(self._partitions_of(df))
        )

    def replace(self, df: DataFrame) -> None:
        self.log.commit("replace", Commit([self._write(df)], df.schema.jsonValue()))

    def replace_partitions(
        self, df: DataFrame, scope_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions in ``df`` and drop those that appear only in ``scope_df``."""
        version_dir = self._write(df)
        entries = storage.list_entries(f"{self.log.folder}/{version_dir}")
        new_paths = sorted(
            f"{version_dir}/{entry.base_name}" for entry in entries if not entry.is_file
        )
        previous_paths = self.log.head().paths
        replaced_partitions = set(map(_parse_partition_value, new_paths))
        if previous_paths and scope_df is not None:
            replaced_partitions.update(self._partitions_of(scope_df))
        retained_paths = [
            path
            for path in previous_paths
            if _parse_partition_value(path) not in replaced_partitions
        ]
        self.log.commit(
            "replace", Commit(retained_paths + new_paths, df.schema.jsonValue())
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            value for (value,) in df.select(*self._partition_by).distinct().collect()
        ]


def save(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite the ``SnapshotTable`` in ``folder`` with ``df`` and return the written table."""
    table = SnapshotTable(df.sparkSession, folder, partition_by)
    table.replace(df)
    return table.read()


def _parse_partition_value(path: str) -> str:
    return unquote(path.rpartition("=")[2].removeprefix(storage.EMPTY_PARTITION))


class MergeTable(_BaseTable):
    """A merge-on-read table. Each batch appends only its rows, so write cost follows batch size.

    Without ``merge_fn``, reads return all appended rows. Otherwise, ``merge_fn`` is applied to
    those rows, which also include ``VERSION_COLUMN``. Merging some batches early must not change
    the result, because the latest folders are compacted whenever ``FAN_IN`` of them hold the same
    number of batches. This keeps the folder count low and rewrites each row only a logarithmic
    number of times.

    A table with a ``key`` is hash-partitioned on it, so a lookup of a few keys scans only their
    partitions.
    """

    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        super().__init__(
            spark, folder, [*partition_by, *([_BUCKET_COLUMN] if key else [])]
        )
        self._merge = merge_fn
        self._key = key

    def create(self, schema: StructType) -> None:
        super().create(
            StructType([*schema]).add(_BUCKET_COLUMN, "integer")
            if self._key
            else schema
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``among`` is given, keys not in it may be skipped before merging."""
        with self.log.listed_once():
            df = self._scan(self.log.head().paths)
        if among is not None:
            if self._key:
                bucket_rows = among.select(self._bucket()).distinct().collect()
                df = df.filter(
                    col(_BUCKET_COLUMN).isin([bucket for (bucket,) in bucket_rows])
                )
            key_hash = xxhash64(*among.columns).alias("_among")
            indexed_df = df.select(
                "*", key_hash, col("_metadata.row_index").alias("_place")
            )
            lookup_keys_df = among.select(key_hash).distinct()
            df = salted_join(
                indexed_df, lookup_keys_df, ["_among"], salt_by=["_place"]
            ).select(df.columns)
        return self._merged(df)

    def last_batch(self) -> DataFrame:
        with self.log.listed_once():
            return self._scan(self.log.head().paths[-1:]).drop(
                VERSION_COLUMN, _BUCKET_COLUMN
            )

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` idempotently, skipping the write if ``batch_id`` is already committed."""
        with self.log.listed_once():
            if self.log.has(batch_id):
                return
            paths, _, batch_counts = self.log.head()
            tail = slice(-self.FAN_IN, None)
            while (
                len(batch_counts) >= self.FAN_IN and len(set(batch_counts[tail])) == 1
            ):
                compacted_df = self._merged(self._scan(paths[tail]))
                paths[tail] = [self._write(self._with_bucket(compacted_df))]
                batch_counts[tail] = [sum(batch_counts[tail])]
            df = self._with_bucket(df)
            snapshot = Commit(
                [*paths, self._write(df)], df.schema.jsonValue(), [*batch_counts, 1]
            )
            self.log.commit(batch_id, snapshot)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._key), lit(KEY_BUCKETS)).cast("int")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET_COLUMN, self._bucket()) if self._key else df

    def _write(self, df: DataFrame) -> str:
        if self._partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self._partition_by)
        return super()._write(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        df = df.drop(_BUCKET_COLUMN)
        return self._merge(df).select(*df.drop(VERSION_COLUMN).columns)
