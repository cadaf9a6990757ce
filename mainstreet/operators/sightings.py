"""Analyze a harvest's logged result cards for new profiles, pending visits and redundant searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    sort_array,
)

from mainstreet.fields import CITY_KEY, PROFILE_KEY, VISIT_ORDER
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.similarity import find_similar_sets
from mainstreet.operators.skew import first_per_key
from mainstreet.runtime import materialize

_CARD_ORDER = [*VISIT_ORDER, "card_id"]
_SEARCH_KEY = [*CITY_KEY, "industry"]


def filter_with_profile(cards: DataFrame) -> DataFrame:
    return cards.filter(col("profile_url").isNotNull())


def filter_unvisited(profiles: DataFrame, visited: DataFrame) -> DataFrame:
    return profiles.join(
        visited.select(*PROFILE_KEY).distinct(), PROFILE_KEY, "left_anti"
    )


def first_sightings(cards: DataFrame) -> DataFrame:
    """Return the first card in visit order and the card count for each state and profile."""
    distinct_cards = (
        filter_with_profile(cards)
        .select("profile_url", *_SEARCH_KEY, *_CARD_ORDER)
        .distinct()
    )
    first_cards = first_per_key(
        distinct_cards, PROFILE_KEY, _CARD_ORDER, count("*").alias("sightings")
    )
    return first_cards.select(
        *PROFILE_KEY, "card_id", "search_city", "industry", "sightings"
    )


def build_pending_queue(cards: DataFrame, visited: DataFrame) -> DataFrame:
    """Return discovered but unvisited profiles, numbered per state in visit order."""
    profile_cards = filter_with_profile(cards).select(*PROFILE_KEY, *_CARD_ORDER)
    pending = materialize(
        filter_unvisited(
            first_per_key(profile_cards, PROFILE_KEY, _CARD_ORDER), visited
        )
    )
    queue = order_within_groups(pending, ["state"], _CARD_ORDER).number("queue_pos")
    return queue.select(*PROFILE_KEY, "card_id", "queue_pos")


def search_yield(cards: DataFrame) -> DataFrame:
    """Count cards, distinct profiles and newly discovered profiles per search."""
    search_counts = cards.groupBy(*_SEARCH_KEY).agg(
        count_distinct("card_id").alias("cards"),
        count_distinct("profile_url").alias("profiles"),
    )
    profile_cards = filter_with_profile(cards).select(
        "profile_url", *_SEARCH_KEY, *_CARD_ORDER
    )
    first_cards_by_search = first_per_key(
        profile_cards, PROFILE_KEY, _CARD_ORDER
    ).groupBy(*_SEARCH_KEY)
    city_window = Window.partitionBy(*CITY_KEY)
    return (
        search_counts.join(
            first_cards_by_search.agg(count("*").alias("new_profiles")),
            _SEARCH_KEY,
            "left",
        )
        .fillna({"new_profiles": 0})
        .withColumn("city_is_empty", F.max("new_profiles").over(city_window) == 0)
    )


def industry_overlap(cards: DataFrame) -> DataFrame:
    """Count the profiles shared by each pair of search terms within a state.

    Profiles are pre-aggregated by their set of search terms, so pairs are generated once per
    distinct set rather than once per profile.
    """
    pair_cols = ["industry_a", "industry_b"]
    pair_counts = (
        filter_with_profile(cards)
        .groupBy(*PROFILE_KEY)
        .agg(sort_array(collect_set("industry")).alias("terms"))
        .groupBy("state", "terms")
        .count()
        .select("*", explode("terms").alias("industry_a"))
        .select("*", explode("terms").alias("industry_b"))
        .groupBy("state", *pair_cols)
        .agg(F.sum("count").alias("shared_profiles"))
    )
    # A term's largest overlap is with itself, so the maximum equals its total profile count.
    size_a, size_b = (
        F.max("shared_profiles").over(Window.partitionBy("state", name))
        for name in pair_cols
    )
    return pair_counts.select(
        "state",
        *pair_cols,
        size_a.alias("profiles_a"),
        size_b.alias("profiles_b"),
        "shared_profiles",
        (col("shared_profiles") / (size_a + size_b - col("shared_profiles"))).alias(
            "jaccard"
        ),
    ).filter(col("industry_a") < col("industry_b"))


def find_redundant_cities(cards: DataFrame, min_jaccard: float) -> DataFrame:
    """Find same-state city pairs whose profile sets have Jaccard similarity >= ``min_jaccard``."""
    city_profiles = filter_with_profile(cards).select(*CITY_KEY, "profile_url")
    return find_similar_sets(city_profiles, min_jaccard).toDF(
        "state", "city_a", "city_b", "shared_profiles", "jaccard"
    )
