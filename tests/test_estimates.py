"""Tests that sketch-based jobs stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mainstreet.operators import sketches
from mainstreet.plans import coverage, quality
from tests.by_hand import group_rows
from tests.helpers import (
    make_card,
    collect_rows,
    read_snapshot,
    collect_sorted_tuples,
    write_tables,
)


def test_profile_reach_is_within_error_bound(spark, data_dir, by_hand):
    profiles_by_group = defaultdict(set)
    for row in by_hand.table("search_cards"):
        if row["profile_url"] is not None:
            state, industry = row["state"], row["industry"]
            for group in ((2, state, industry), (1, state, None), (0, None, None)):
                profiles_by_group[group].add(row["profile_url"])
    estimates = collect_sorted_tuples(coverage.approx_profile_reach(spark, data_dir))
    assert len(estimates) == len(profiles_by_group)
    for *group, estimate in estimates:
        exact_count = len(profiles_by_group[tuple(group)])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_reach_sketches_merge_across_runs(spark, tmp_path):
    for day, urls in enumerate(["abc", "cd"]):
        cards = [make_card(1, url, 24 * day) for url in [*urls, ""]]
        input_dir = write_tables(tmp_path / f"day{day}", search_cards=cards)
        reach_df = coverage.approx_profile_reach(
            spark, input_dir, output=str(tmp_path / "out")
        )
    assert collect_sorted_tuples(reach_df, "level", "profiles_estimate") == [
        (0, 5),
        (1, 5),
        (2, 5),
    ]


def test_fetch_time_quantiles_are_within_rank_error_bound(spark, data_dir, by_hand):
    durations = defaultdict(list)
    for row, *_ in group_rows(by_hand.table("directory_pages"), "fetch_id").values():
        if row["html"] is not None and row["elapsed_ms"] is not None:
            durations[row["kind"], row["fetched_at"].date()].append(row["elapsed_ms"])
    estimates = collect_sorted_tuples(
        coverage.approx_fetch_time_quantiles(spark, data_dir)
    )
    assert len(estimates) == len(durations)
    for kind, day, count, *quantiles in estimates:
        values = sorted(durations[kind, day])
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_contact_heavy_hitters_are_within_error_bound(spark, data_dir, by_hand):
    heavy_hitters = group_rows(
        collect_rows(quality.approx_heavy_contacts(spark, data_dir)), "field"
    )
    for field in ("address", "phone_number", "external_link"):
        counts = Counter(
            row[field] for row in by_hand.table("listings") if row[field] is not None
        )
        tolerance = 0.001 * counts.total()
        estimates = {
            row["value"]: row["count_estimate"] for row in heavy_hitters[field]
        }
        assert {
            value for value, count in counts.items() if count > 2 * tolerance
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                counts[value] >= tolerance
                and abs(estimate - counts[value]) <= tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    unique_value = col("id").cast("string")
    value = (
        when(bucket < 21, "heavy").when(bucket < 30, "light").otherwise(unique_value)
    )
    df = spark.range(1_000_000).select(value.alias("phone"))
    ((_, heavy_hitter, estimate),) = collect_sorted_tuples(
        sketches.find_heavy_hitters(df, ["phone"], 0.002)
    )
    assert heavy_hitter == "heavy" and abs(estimate - 2_100) <= 500


def test_visited_filter_returns_only_unvisited_profiles(
    spark, data_dir, by_hand, tmp_path
):
    visited = group_rows(by_hand.table("visited_profiles"), "state", "profile_url")
    discovered = group_rows(by_hand.table("search_cards"), "state", "profile_url")
    pending = {
        pair for pair in discovered if pair[1] is not None and pair not in visited
    }
    actual = collect_sorted_tuples(
        coverage.approx_visited_filter(spark, data_dir, output=str(tmp_path))
    )
    assert len(actual) == len(set(actual)) and set(actual) <= pending
    assert len(pending) - len(actual) <= 0.02 * len(pending) + 3
    bloom_filter_df = read_snapshot(spark, tmp_path / "visited_filter")
    assert {dtype for _, dtype in bloom_filter_df.dtypes} == {"bigint"}


def test_visited_filter_has_low_false_positive_rate_at_scale(spark):
    profiles_df = spark.range(200_000).select(
        "id", lit("nj").alias("state"), col("id").cast("string").alias("profile_url")
    )
    unvisited_df = sketches.find_definitely_unvisited(
        profiles_df, sketches.visited_filter(profiles_df.filter("id < 100000"))
    )
    min_id, count = unvisited_df.agg(
        F.min(col("profile_url").cast("int")), F.count("*")
    ).first()
    assert min_id >= 100_000 and count > 99_700
