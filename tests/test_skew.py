"""Tests for salted joins and selecting the first or last row per key."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from mainstreet.operators.skew import first_per_key, last_per_key, salted_join
from mainstreet.runtime import session_settings
from tests.helpers import assert_same_rows, make_df, collect_rows, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and another third are null."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    return spark.range(30_000).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how, as_if_large):
    lookup = make_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )
    salted = salted_join(rows, lookup, ["key"], how, salt_by=["id"])
    assert salted.columns == ["key", "id", "label"]
    assert_same_rows(salted, collect_rows(rows.join(lookup, "key", how)))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, rows, as_if_large
):
    lookup = make_df(spark, "key bigint, label string", [(0, "a")])
    joined = salted_join(rows, lookup, ["key"], "left", salt_by=["id"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = collect_rows(
            joined.select("key", spark_partition_id().alias("task"))
        )
    assert (
        max(Counter((row["key"], row["task"]) for row in key_partitions).values())
        < 5_500
    )


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = make_df(
        spark,
        "key string, place int, value string",
        [("a", 2, "x"), ("a", 1, None)] * 2,
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["place"])) == [
        ("a", 1, None)
    ]
    last_with_count = last_per_key(df, ["key"], ["place"], count("*").alias("rows"))
    assert collect_sorted_tuples(last_with_count) == [("a", 2, "x", 4)]
