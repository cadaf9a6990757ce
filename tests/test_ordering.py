"""Compare standard and sliced window operations against a Python sort."""

import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from mainstreet.operators.ordering import nulls_last, order_within_groups
from tests.by_hand import group_rows
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_rows,
    collect_sorted_tuples,
)

SCHEMA = "id bigint, team string, word string, moment timestamp, note string"


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate skewed groups (one large, two medium, many small); a third of rows share a word."""
    rng = random.Random(5)
    alphabet = ["a", "b", " ", "\0", "\1", "～", "𠮷"]
    words = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(600)]
    return [
        {
            "id": row_id,
            "team": rng.choice(["a"] * 6 + ["a\0", "", f"t{rng.randrange(300)}"]),
            "word": rng.choice([*words, *["ab"] * 300, *[None] * 20]),
            "moment": timestamp_at(rng.uniform(-1e6, 1e3)),
            "note": f"n{row_id}" if rng.random() < 0.005 else None,
        }
        for row_id in range(-2000, 2000)
    ]


def sort_and_group_by_team(rows: list[dict], sort_key) -> list[list[dict]]:
    return list(group_rows(sorted(rows, key=sort_key), "team").values())


def test_row_number(spark, rows, at_both_sizes):
    window = order_within_groups(
        make_df(spark, SCHEMA, rows), ["team"], [*nulls_last("word"), "id"]
    )
    sorted_groups = sort_and_group_by_team(
        rows, lambda row: (row["word"] is None, row["word"], row["id"])
    )
    expected = [
        dict(row, place=row_num)
        for group in sorted_groups
        for row_num, row in enumerate(group, 1)
    ]
    assert_same_rows(window.number("place", start=1), expected)


def test_forward_fill(spark, rows, at_both_sizes):
    expected = []
    for group in sort_and_group_by_team(rows, lambda row: -row["id"]):
        last_note = None
        expected += [
            dict(row, note=(last_note := row["note"] or last_note)) for row in group
        ]
    window = order_within_groups(make_df(spark, SCHEMA, rows), ["team"], [-col("id")])
    assert_same_rows(window.fill_down("note"), expected)


def test_lag_and_lead(spark, rows, at_both_sizes):
    expected = []
    for group in sort_and_group_by_team(rows, lambda row: row["moment"]):
        ids = [None, *(row["id"] for row in group), None]
        expected += [
            dict(row, place=row_num, before=ids[row_num - 1], after=ids[row_num + 1])
            for row_num, row in enumerate(group, 1)
        ]
    window = order_within_groups(make_df(spark, SCHEMA, rows), ["team"], ["moment"])
    assert_same_rows(window.lag(col("id"), "before"), expected)
    neighbours_df = window.with_neighbours("place", col("id"), "earlier", "after")
    assert_same_rows(neighbours_df.drop("earlier"), expected)


def test_rank(spark, rows, at_both_sizes):
    def sort_key(row: dict) -> tuple:
        return (row["word"] is not None, row["word"] or "")

    expected = []
    for group in sort_and_group_by_team(rows, sort_key):
        keys = list(map(sort_key, group))
        peer_counts = Counter(keys)
        expected += [
            dict(
                r,
                rank=bisect_left(keys, sort_key(r)) + 1,
                peers=peer_counts[sort_key(r)],
            )
            for r in group
        ]
    window = order_within_groups(make_df(spark, SCHEMA, rows), ["team"], ["word"])
    assert_same_rows(window.rank("rank", "peers", salt_by=["id"]), expected)


def test_skewed_group_and_hot_key_are_split_across_partitions(spark, as_if_large):
    word_col = when(col("id") % 2 == 0, "5 hot").otherwise(col("id").cast("string"))
    skewed_df = spark.range(40_000).withColumns({"team": lit("only"), "word": word_col})
    ranked_df = order_within_groups(skewed_df, ["team"], ["word"]).rank(
        "rank", "peers", salt_by=["id"]
    )
    ranked_rows = collect_rows(
        ranked_df.select("rank", spark_partition_id().alias("task"))
    )
    assert max(Counter(row["task"] for row in ranked_rows).values()) < 10_000
    ranks = [row["rank"] for row in ranked_rows]
    assert ranks == sorted(ranks)


def test_empty_and_single_row_input(spark, as_if_large):
    df = make_df(spark, "team string, id int", [("a", 5)])
    assert collect_sorted_tuples(
        order_within_groups(df, ["team"], ["id"]).number("place")
    ) == [("a", 5, 0)]
    assert (
        collect_sorted_tuples(
            order_within_groups(df.filter("id < 0"), ["team"], ["id"]).number("place")
        )
        == []
    )
