"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from mainstreet.fields import PROFILE_KEY
from mainstreet.functions.times import to_utc_date
from mainstreet.operators.pages import filter_with_html
from mainstreet.operators.sightings import filter_with_profile

# 2**14 registers give HyperLogLog a standard error of about 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# Partial frequent-items sketches are pre-merged in this many buckets, not all in one task.
_MERGE_BUCKETS = 512
# These give the Bloom filter of visited profiles a false positive rate of about 0.1%.
_KEYS_PER_WORD = 2.5
_BITS_PER_KEY = 7


def build_daily_reach(cards: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the profiles seen per day, state and industry."""
    sketch = hll_sketch_agg(xxhash64("profile_url"), _REGISTER_BITS)
    day = to_utc_date("seen_at").alias("day")
    return (
        filter_with_profile(cards)
        .groupBy(day, "state", "industry")
        .agg(sketch.alias("sketch"))
    )


def merge_daily_reach(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge two ``build_daily_reach`` results. A card present in both is counted once."""
    grouped = new.unionByName(stored).groupBy("day", "state", "industry")
    return grouped.agg(hll_union_agg("sketch").alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct profiles per state and industry (level 2), per state (1) and overall (0)."""
    return (
        sketches.rollup("state", "industry")
        .agg(
            (2 - bit_count(grouping_id())).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("profiles_estimate"),
        )
        .select("level", "state", "industry", "profiles_estimate")
    )


def fetch_time_quantiles(fetches: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 latency of successful fetches, per kind and day."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "elapsed_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_with_html(fetches)
        .filter(col("elapsed_ms").isNotNull())
        .select(
            "fetch_id",
            "kind",
            to_utc_date("fetched_at").alias("fetch_day"),
            "elapsed_ms",
        )
        .distinct()
        .groupBy("kind", "fetch_day")
        .agg(
            count("*").alias("fetches"),
            *(
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that make up more than ``min_share`` of a field, in a single pass.

    The frequent-items sketch is sized for an error below ``min_share / 4``, so a cutoff of
    ``0.75 * min_share`` includes every heavy hitter and no value below ``min_share / 2``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    sketch = expr(f"approx_top_k_accumulate(value, {max_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        df.unpivot([], list(fields), "field", "value")
        .dropna()
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("field", "lane")
        .agg(count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("field")
        .agg(F.sum("values").alias("values"), top_k.alias("top"))
        .select("field", "values", inline("top").alias("value", "count_estimate"))
        .filter(col("count_estimate") >= 0.75 * min_share * col("values"))
        .drop("values")
    )


def visited_filter(visited: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the visited profile keys, as a table of 64-bit words.

    Each key sets a few bits in one word. Because the filter is a table, it can be built and
    probed with ordinary aggregations and joins at any scale. It stores no URLs.
    """
    num_words = math.ceil(visited.count() / _KEYS_PER_WORD) + 1
    return (
        visited.groupBy(_word(num_words).alias("word"))
        .agg(bit_or(_bloom_bit_mask()).alias("bits"))
        .withColumn("words", lit(num_words).cast("bigint"))
    )


def find_definitely_unvisited(cards: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the distinct profile keys in ``cards`` that are definitely not in the Bloom filter."""
    profile_keys = filter_with_profile(cards).select(*PROFILE_KEY).distinct()
    first_row = bloom_filter.first()
    if first_row is None:
        return profile_keys
    return (
        profile_keys.withColumns(
            {"word": _word(first_row.words), "wanted": _bloom_bit_mask()}
        )
        .join(bloom_filter, "word", "left")
        .filter(~col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted")))
        .select(*PROFILE_KEY)
    )


def _word(num_words: int) -> Column:
    return pmod(xxhash64(*PROFILE_KEY), lit(num_words))


def _bloom_bit_mask() -> Column:
    hash_expr = f"xxhash64('bits', {', '.join(PROFILE_KEY)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))
