"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize, session_settings, get_shuffle_partitions

MAX_DOC_ID = 2**63 - 1

_GROUPS_PER_TASK = 32


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def make_temp_name() -> str:
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, replacing any column of the same name.

    Exploding a one-element array stops Catalyst from inlining the expression into later filters.
    """
    temp_col = make_temp_name()
    struct_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def scratch_write_config(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd compression, small Arrow batches and eager shuffle file cleanup."""
    return session_settings(
        spark,
        {
            "spark.sql.parquet.compression.codec": "zstd",
            "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory to truncate its lineage."""
    with scratch_write_config(df.sparkSession):
        return materialize(df)


def get_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups for ``total_size``, using smaller groups to avoid idle cores."""
    min_groups = min(
        spark.sparkContext.defaultParallelism, 16 * total_size // group_size
    )
    return max(-(-total_size // group_size), min_groups, 1)


def get_task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the number of tasks to use for ``n_groups`` groups of bounded size."""
    return min(
        4 * n_groups, max(get_shuffle_partitions(spark), n_groups // _GROUPS_PER_TASK)
    )


def apply_to_shards(
    df: DataFrame, keys: Sequence[str], n_shards: int, func: Callable, schema: str
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and apply ``func`` to each shard as an Arrow table."""
    return (
        df.withColumn("shard", pmod(xxhash64(*keys), lit(n_shards)))
        .repartition(get_task_count(df.sparkSession, n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: func(shard), schema)
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys (``None`` if absent).

    A key is skewed if it has more than ``max_rows_per_key`` rows.
    """
    skewed_keys = stored(
        df.groupBy(*keys).count().filter(col("count") > max_rows_per_key)
    )
    if skewed_keys.isEmpty():
        return df, None
    non_key_cols = [name for name in df.columns if name not in keys]
    joined_df = stored(salted_join(df, skewed_keys, keys, "left", salt_by=non_key_cols))
    is_unskewed = col("count").isNull()
    return joined_df.filter(is_unskewed).select(df.columns), joined_df.filter(
        ~is_unskewed
    ).select(df.columns)
