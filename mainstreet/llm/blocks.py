"""Partition a corpus into blocks of a few megabytes for multi-pass operators."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from mainstreet.llm.frames import (
    scratch_write_config,
    get_group_count,
    doc_id_nulls_last,
    get_task_count,
    text_or_empty,
)
from mainstreet.runtime import scratch_folder

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
_ROW_BYTES = 64
# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


def assign_blocks(
    df: DataFrame, get_block_count: Callable[[int], int]
) -> tuple[DataFrame, int, int]:
    """Add ``block`` to rows of ``doc_id`` and ``text``; also return block count and total bytes.

    ``get_block_count`` maps a size in bytes to a number of blocks. Rows are assigned by content
    hash, independent of input partitioning. If duplicates of one row would overflow a block, rows
    are assigned by position instead, after a sort that keeps task retries deterministic.
    """
    row_hash = xxhash64("doc_id", "text")
    row_bytes = octet_length(text_or_empty()) + _ROW_BYTES
    group_sizes_df = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    size_stats = group_sizes_df.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    total_bytes, max_duplicate_bytes = (value or 0 for value in size_stats)
    num_blocks = get_block_count(total_bytes)
    if max_duplicate_bytes > total_bytes / num_blocks:
        df = df.sortWithinPartitions(row_hash)
        row_hash = xxhash64(monotonically_increasing_id())
    return (
        df.withColumn("block", pmod(row_hash, lit(num_blocks)).cast("int")),
        num_blocks,
        total_bytes,
    )


class BlockTable:
    """Documents stored in a scratch table bucketed by block.

    Texts are shuffled once, on write. Per-block metadata from later passes is shuffled to the
    matching bucket. Each block is passed to a function as an Arrow table in corpus order: by
    ``doc_id``, then by ``tie``, a hash of the text used as a tiebreaker.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.spark = spark = documents.sparkSession
        self._names = {
            "text" if name == "text" else f"column_{index}": name
            for index, name in enumerate(documents.columns)
        }
        doc_id_alias = list(self._names)[documents.columns.index("doc_id")]
        df = documents.toDF(*self._names).withColumn("doc_id", col(doc_id_alias))
        df = df.withColumns(
            {"doc_id": doc_id_nulls_last(), "text": col("text").cast("string")}
        )
        df, num_blocks, self.size = assign_blocks(
            df, lambda size: get_group_count(spark, size, block_bytes)
        )
        num_buckets = min(get_task_count(spark, num_blocks), _MAX_BUCKETS)
        df = df.repartition(num_buckets, "block").withColumns(
            {"tie": F.hash("text"), "row": monotonically_increasing_id()}
        )
        self._rows = _write_bucketed_table(df, num_buckets)

    def scan(
        self, func: Callable, schema: str, metadata_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its rows of ``metadata_df`` if given."""
        df = self._rows.select("block", "doc_id", "tie", "row", "text")
        return _apply_per_block(df, func, schema, metadata_df)

    def annotate(
        self, func: Callable, schema: str, metadata_df: DataFrame
    ) -> DataFrame:
        """Return the documents with the columns computed by ``func(block, metadata)`` added."""
        added_schema = StructType.fromDDL(schema)
        passthrough_columns = {
            key: name
            for key, name in self._names.items()
            if name.lower() not in added_schema.names
        }

        def annotate_block(block: pa.Table, metadata: pa.Table) -> pa.Table:
            return pa.table(
                {key: block[key] for key in passthrough_columns} | func(block, metadata)
            )

        output_schema = StructType(
            [*(self._rows.schema[key] for key in passthrough_columns), *added_schema]
        )
        return _apply_per_block(
            self._rows, annotate_block, output_schema, metadata_df
        ).toDF(*passthrough_columns.values(), *added_schema.names)


def _apply_per_block(
    df: DataFrame,
    func: Callable,
    schema: str | StructType,
    metadata_df: DataFrame | None,
) -> DataFrame:
    sort_keys = [(name, "ascending") for name in ("doc_id", "tie", "row")]
    blocks = df.groupBy("block")
    if metadata_df is None:
        return blocks.applyInArrow(lambda block: func(block.sort_by(sort_keys)), schema)
    return blocks.cogroup(metadata_df.groupBy("block")).applyInArrow(
        lambda block, metadata: func(block.sort_by(sort_keys), metadata), schema
    )


def _write_bucketed_table(df: DataFrame, num_buckets: int) -> DataFrame:
    """Write a scratch table bucketed by block and return it as a DataFrame.

    Bucketing requires a catalog table, so one is registered and dropped once it has been resolved.
    """
    spark = df.sparkSession
    table_name = f"blocks_{uuid4().hex}"
    with scratch_write_config(spark):
        df.write.bucketBy(num_buckets, "block").saveAsTable(
            table_name, format="parquet", path=scratch_folder(spark, "blocks")
        )
    bucketed_df = spark.table(table_name).select(*df.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
