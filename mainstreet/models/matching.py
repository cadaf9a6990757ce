"""Duplicate detection among business profiles that share an address.

Implements the unsupervised record linkage model of Fellegi and Sunter (1969). Field agreement
rates for non-matches (u probabilities) are estimated from random pairs. Those for matches (m
probabilities) and the match prior are then fitted to same-address pairs by expectation-maximisation.
Spark generates and compares the pairs; fitting needs only the counts of a few agreement patterns.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from mainstreet.functions.contacts import address_key, phone_key
from mainstreet.functions.text import categories, jaccard, null_if_empty
from mainstreet.operators.businesses import HARVEST_ORDER
from mainstreet.operators.cleanup import usable
from mainstreet.operators.components import components
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.skew import last_per_key, salted_join
from mainstreet.runtime import materialize, repartition_small_input, task_count

# Agreement levels for each field. A field that is null on either side is `missing` and does not
# affect the score.
COMPARISON_LEVELS = {
    "name": ("same", "similar", "different"),
    "phone": ("same", "different"),
    "website": ("same", "different"),
    "categories": ("same", "similar", "different"),
}

# Number of preceding profiles, in name order, that each profile is compared with.
NEIGHBOUR_WINDOW_SIZE = 24

_ADDRESS_PROFILE_KEY = ["address_key", "profile_url"]
_NAME_ORDER = ["name", "profile_url"]
# Profiles at an address are paired in chunks of this size to spread skewed addresses across tasks.
_RUN_LENGTH = 512
_OUTCOMES = [
    (field, level) for field, levels in COMPARISON_LEVELS.items() for level in levels
]
_MAX_EDIT_DISTANCE = 2
_MIN_CATEGORY_OVERLAP = 0.5
_EM_STEPS = 200
# Priors for the m and u probabilities. They initialise EM and act as pseudocounts worth one pair,
# so no level gets zero probability.
_M_PRIORS = {"same": 0.7, "similar": 0.2, "different": 0.1}
_U_PRIORS = {"same": 0.01, "similar": 0.04, "different": 0.95}


def occupants(listings: DataFrame) -> DataFrame:
    """Return the latest normalised comparison fields for each address and profile."""
    name = trim(regexp_replace(lower("business_name"), r"[^\p{L}\p{N}]+", " "))
    website = regexp_replace(lower("external_link"), r"^https?://(www\.)?|/+$", "")
    sorted_categories = sort_array(categories(col("additional_info")))
    normalized = repartition_small_input(usable(listings), "profile_url").select(
        address_key("address").alias("address_key"),
        "profile_url",
        *HARVEST_ORDER,
        null_if_empty(name).alias("name"),
        phone_key("phone_number").alias("phone"),
        null_if_empty(website).alias("website"),
        nullif(sorted_categories, array()).alias("categories"),
    )
    return last_per_key(normalized, _ADDRESS_PROFILE_KEY, HARVEST_ORDER).drop(
        *HARVEST_ORDER
    )


def build_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Build same-address pairs from ``occupants`` output, with an agreement level for each field.

    All addresses use the same rule. Each profile is paired with the ``NEIGHBOUR_WINDOW_SIZE``
    preceding it by name, which covers all pairs at a typical address. It is also paired with the
    first profile for each of its blocking keys, which links duplicates at large addresses such as
    mail drops in linear time.
    """
    address_counts = profiles.groupBy("address_key").agg(count("*").alias("occupants"))
    shared_addresses = address_counts.filter(col("occupants") > 1)
    candidate_profiles = materialize(
        salted_join(
            profiles, shared_addresses, ["address_key"], salt_by=["profile_url"]
        )
    )
    ranked_profiles = materialize(
        order_within_groups(candidate_profiles, ["address_key"], _NAME_ORDER).number(
            "place"
        )
    )
    pairs = _pair_by_sorted_name(ranked_profiles).unionByName(
        _pair_by_blocking_key(ranked_profiles)
    )
    return pairs.filter(col("profile_url") != col("other.profile_url")).select(
        "address_key",
        "occupants",
        least("profile_url", "other.profile_url").alias("profile_a"),
        greatest("profile_url", "other.profile_url").alias("profile_b"),
        *_agreement_columns(),
    )


def _pair_by_sorted_name(ranked_profiles: DataFrame) -> DataFrame:
    """Pair each profile with its preceding neighbours (``other``) without shuffling the pairs."""
    chunk, lookahead_chunk = (
        floor((col("place") + offset) / _RUN_LENGTH)
        for offset in (0, NEIGHBOUR_WINDOW_SIZE)
    )
    preceding_window = (
        Window.partitionBy("address_key", "run")
        .orderBy("place")
        .rowsBetween(-NEIGHBOUR_WINDOW_SIZE, -1)
    )
    return (
        # Replicate the last profiles of each chunk into the next to cover pairs at the boundary.
        ranked_profiles.withColumn("run", explode(sequence(chunk, lookahead_chunk)))
        .repartition(task_count(ranked_profiles), "address_key", "run")
        .withColumn(
            "others",
            collect_list(struct("profile_url", *COMPARISON_LEVELS)).over(
                preceding_window
            ),
        )
        .filter(col("run") == chunk)
        .select(*ranked_profiles.columns, explode("others").alias("other"))
    )


def _pair_by_blocking_key(ranked_profiles: DataFrame) -> DataFrame:
    """Pair each profile with the first ``other`` per blocking key, unless already paired by name."""
    join_keys = ["clue", "address_key"]
    position_columns = ["address_key", "place"]
    large_address_profiles = ranked_profiles.filter(
        col("occupants") > NEIGHBOUR_WINDOW_SIZE + 1
    )
    blocking_key = explode(_blocking_keys()).alias("clue")
    profile_keys = materialize(
        large_address_profiles.repartition(
            task_count(ranked_profiles), *position_columns
        ).select(*position_columns, blocking_key)
    )
    is_outside_window = col("place") - col("first") > NEIGHBOUR_WINDOW_SIZE
    position_ranges = profile_keys.groupBy(*join_keys).agg(
        F.min("place").alias("first"), F.max("place").alias("place")
    )
    first_positions = materialize(
        position_ranges.filter(is_outside_window).drop("place")
    )
    links = salted_join(
        profile_keys, first_positions, join_keys, salt_by=["place"]
    ).filter(is_outside_window)
    pairs = materialize(
        links.select(*position_columns, "first")
        .distinct()
        .join(large_address_profiles, position_columns)
    )
    other_profiles = large_address_profiles.select(
        *position_columns, struct("profile_url", *COMPARISON_LEVELS).alias("other")
    )
    other_profiles = other_profiles.withColumnRenamed("place", "first")
    joined_pairs = salted_join(
        pairs, other_profiles, ["address_key", "first"], salt_by=["place"]
    )
    return joined_pairs.select(*ranked_profiles.columns, "other")


def _blocking_keys() -> Column:
    """Return hashed blocking keys for finding potential duplicates.

    Two profiles share a key if they have the same phone, website, categories or name, if their
    names match after a single-character deletion (a typo), or if one name is a word prefix of the
    other.
    """
    words = split("name", " ")

    def hash_deletion_variant(position: Column) -> Column:
        return xxhash64(overlay("name", lit(""), position, 1))

    def hash_word_prefix(_: Column, last_index: Column) -> Column:
        return xxhash64(array_join(F.slice(words, 1, last_index + 1), " "))

    positions = sequence(lit(1), length("name"))
    name_keys = concat(
        transform(positions, hash_deletion_variant), transform(words, hash_word_prefix)
    )
    exact_match_values = array_compact(
        array("phone", "website", array_join("categories", ","))
    )
    return array_union(
        coalesce(name_keys, array()),
        transform(exact_match_values, lambda text: xxhash64(text)),
    )


def build_random_pairs(profiles: DataFrame) -> DataFrame:
    """Pair profiles pseudo-randomly by hash order and return their field agreement levels."""
    hashed_profiles = profiles.withColumn(
        "lot", xxhash64(*_ADDRESS_PROFILE_KEY)
    ).withColumn("urn", col("lot") % 16)
    return (
        order_within_groups(hashed_profiles, ["urn"], ["lot", "profile_url"])
        .lag(struct("profile_url", *COMPARISON_LEVELS), "other")
        .filter(col("profile_url") != col("other.profile_url"))
        .select(*_agreement_columns())
    )


def _agreement_columns() -> list[Column]:
    left_name, right_name = (concat(name, lit(" ")) for name in ("name", "other.name"))
    is_word_prefix = left_name.startswith(right_name) | right_name.startswith(left_name)
    is_similar = {
        "name": is_word_prefix
        | (levenshtein(left_name, right_name, _MAX_EDIT_DISTANCE) >= 0),
        "categories": jaccard("categories", "other.categories")
        >= _MIN_CATEGORY_OVERLAP,
    }

    def compare_field(field: str) -> Column:
        is_equal = col(field) == col("other")[field]
        return (
            when(is_equal.isNull(), "missing")
            .when(is_equal, "same")
            .when(is_similar.get(field, lit(False)), "similar")
            .otherwise("different")
        )

    return [
        compare_field(field).alias(f"{field}_agreement") for field in COMPARISON_LEVELS
    ]


def _block_size_penalty() -> Column:
    """Return the log-odds penalty for address size: more candidates make each match less likely."""
    return log(col("occupants") - 1)


@dataclass
class MatchModel:
    """Prior match log odds for a two-profile address, and a weight per field agreement level."""

    prior: float
    weights: dict[tuple[str, str], float]

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``match_probability`` and ``is_same_business`` to ``build_candidate_pairs`` output."""
        log_odds = (self.prior - _block_size_penalty()) + sum(
            when(col(f"{field}_agreement") == level, weight).otherwise(0)
            for (field, level), weight in self.weights.items()
        )
        return pairs.withColumns(
            {
                "match_probability": 1 / (1 + exp(-log_odds)),
                "is_same_business": log_odds > 0,
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        weights = {("prior", None): self.prior} | self.weights
        rows = [
            {"trait": field, "agreement": level, "log_odds": weight}
            for (field, level), weight in weights.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def select_pairs_for_review(scored: DataFrame) -> DataFrame:
    """Return all matched pairs with their ``business_id``, plus each profile's top-scoring pair.

    ``business_id`` is the smallest profile URL in a connected component of matches at an address,
    so it also links profiles that match only transitively.
    """
    profile_columns = ("profile_a", "profile_b")
    sort_columns = ["match_probability", *profile_columns]
    pair = struct(*sort_columns, *scored.drop("address_key", *sort_columns).columns)
    best_pairs = (
        scored.withColumn("profile_url", explode(array(*profile_columns)))
        .groupBy(*_ADDRESS_PROFILE_KEY)
        .agg(F.max(pair).alias("best"))
        .select("address_key", "best.*")
    )
    matched = materialize(scored.filter("is_same_business"))
    nodes = [
        concat("address_key", lit("\0"), column).alias(column)
        for column in profile_columns
    ]
    component_labels = components(matched.select(*nodes))
    business_id = substring_index(F.min("node"), "\0", -1).alias("business_id")
    component_business_ids = component_labels.groupBy("component").agg(business_id)
    node_business_ids = salted_join(
        component_labels, component_business_ids, ["component"], salt_by=["node"]
    )
    matched_with_ids = salted_join(
        matched.withColumn("node", nodes[0]),
        node_business_ids,
        ["node"],
        salt_by=profile_columns,
    )
    unmatched = best_pairs.filter("not is_same_business").distinct()
    return matched_with_ids.select(*scored.columns, "business_id").unionByName(
        unmatched, True
    )


def train(candidate_pairs: DataFrame, random_pairs: DataFrame) -> MatchModel:
    """Fit the model to the output of ``build_candidate_pairs`` and ``build_random_pairs``."""
    counts, outcomes, _ = _count_agreement_patterns(random_pairs, lit(0))
    u_probabilities = _estimate_outcome_rates(counts @ outcomes, _U_PRIORS)
    counts, outcomes, penalties = _count_agreement_patterns(
        candidate_pairs, F.round(_block_size_penalty(), 1)
    )
    expected_matches = np.zeros_like(counts)
    prior = 0.0
    for _ in range(_EM_STEPS):
        weights = np.log(
            _estimate_outcome_rates(expected_matches @ outcomes, _M_PRIORS)
            / u_probabilities
        )
        expected_matches = counts / (1 + np.exp(penalties - prior - outcomes @ weights))
        prior = np.log(
            (expected_matches.sum() + 1) / ((counts - expected_matches).sum() + 1)
        )
    return MatchModel(float(prior), dict(zip(_OUTCOMES, weights.tolist(), strict=True)))


def _count_agreement_patterns(
    pairs: DataFrame, penalty: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by agreement pattern and penalty; return pair counts, one-hot outcomes and penalties."""
    agreement_columns = [f"{field}_agreement" for field in COMPARISON_LEVELS]
    rows = sorted(
        pairs.groupBy(*agreement_columns, penalty.alias("crowding")).count().collect()
    )
    outcomes = [
        [row[f"{field}_agreement"] == level for field, level in _OUTCOMES]
        for row in rows
    ]
    return (
        np.array([row["count"] for row in rows], float),
        np.array(outcomes, float).reshape(-1, len(_OUTCOMES)),
        np.array([row["crowding"] for row in rows], float),
    )


def _estimate_outcome_rates(counts: np.ndarray, priors: dict[str, float]) -> np.ndarray:
    """Return smoothed outcome probabilities, normalised within each field."""
    smoothed = counts + [priors[level] for _, level in _OUTCOMES]
    fields = np.array([field for field, _ in _OUTCOMES])
    return smoothed / ((fields[:, None] == fields) @ smoothed)
