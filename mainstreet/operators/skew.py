"""Deduplication and joins for skewed data, where one key may have a large share of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from mainstreet.runtime import is_small, get_shuffle_partitions

# Keys with more than ROWS_PER_SALT rows are salted. Only the largest MAX_SALTED_KEYS qualify,
# which bounds the broadcast size; adaptive query execution handles any remaining skew.
ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 1_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle.
    """
    return _select_row_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key."""
    return _select_row_per_key(max_by, df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_winner"), *aggregates
    )
    return aggregated.select(*keys, "_winner.*", *aggregated.columns[len(keys) + 1 :])


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``df`` to spread them across tasks.

    The rows of a hot key are split by a hash of their ``salt_by`` columns, and only the lookup
    rows of hot keys are replicated. Null keys are salted like any other key.
    The key columns of ``df`` are scanned twice.
    """
    if is_small(df):
        return df.join(lookup, list(keys), how)
    key_hash = xxhash64(*keys)
    max_salts = lit(get_shuffle_partitions(df.sparkSession))
    hot_keys = (
        df.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key")
        .limit(MAX_SALTED_KEYS)
        .select(
            "_key", least(ceil(col("count") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    left = add_salt(df, pmod(xxhash64(*salt_by), num_salts))
    right = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
