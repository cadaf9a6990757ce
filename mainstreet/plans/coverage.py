"""Jobs that analyze harvest logs for search coverage, pending profiles and redundant searches."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.operators import sightings, sketches
from mainstreet.runtime import resolve_output_folder
from mainstreet.sources.commits import SnapshotTable, save
from mainstreet.sources.tables import load

__all__ = [
    "first_sightings",
    "pending_profiles",
    "search_yield",
    "industry_overlap",
    "redundant_city_pairs",
    "approx_profile_reach",
    "approx_fetch_time_quantiles",
    "approx_visited_filter",
]


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search cards by state and profile, keeping the first in visit order."""
    return sightings.first_sightings(load(spark, data_dir, "search_cards"))


def pending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each state's ordered queue of discovered but unvisited profiles."""
    cards = load(spark, data_dir, "search_cards")
    return sightings.build_pending_queue(
        cards, load(spark, data_dir, "visited_profiles")
    )


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new businesses each search adds, to explain why some city files are empty."""
    return sightings.search_yield(load(spark, data_dir, "search_cards"))


def industry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in businesses between pairs of search terms within each state."""
    return sightings.industry_overlap(load(spark, data_dir, "search_cards"))


def redundant_city_pairs(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5
) -> DataFrame:
    """Find city pairs whose results have high Jaccard similarity, so one could be skipped."""
    return sightings.find_redundant_cities(
        load(spark, data_dir, "search_cards"), min_jaccard
    )


def approx_profile_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct business counts per state and industry, per state, and overall.

    The estimates are merged from the daily sketches in ``<output>/reach_sketches``. Each run
    merges its cards into the matching day partitions, so older cards need not be retained.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/reach_sketches", ["day"]
    )
    daily_sketches = sketches.build_daily_reach(load(spark, data_dir, "search_cards"))
    if table.exists():
        daily_sketches = sketches.merge_daily_reach(
            daily_sketches, table.read_partitions_of(daily_sketches)
        )
    table.replace_partitions(daily_sketches)
    return sketches.estimate_reach(table.read())


def approx_fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily load-time percentiles per page type, for tuning timeouts."""
    return sketches.fetch_time_quantiles(load(spark, data_dir, "directory_pages"))


def approx_visited_filter(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find unvisited profiles using a Bloom filter of visited ones, which fetchers can share.

    Visited profiles are always excluded; false positives also exclude about 0.1% of unvisited
    profiles. The filter is written to ``<output>/visited_filter``.
    """
    bloom_filter = sketches.visited_filter(load(spark, data_dir, "visited_profiles"))
    saved_filter = save(
        bloom_filter, f"{resolve_output_folder(spark, output)}/visited_filter"
    )
    return sketches.find_definitely_unvisited(
        load(spark, data_dir, "search_cards"), saved_filter
    )
