"""Jaccard similarity joins that avoid an all-pairs comparison.

Both joins use prefix filtering (Bayardo, Ma and Srikant, 2007; Xiao et al., 2008): when each
set's members are sorted by ascending frequency, two similar sets must have overlapping prefixes.
Frequent members, such as a profile listed in every city, sort last and generate no candidates.
"""

import json
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mainstreet.functions.text import jaccard, trigrams
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.skew import last_per_key, salted_join
from mainstreet.runtime import (
    with_pushdown_barrier,
    materialize,
    repartition_small_input,
)

# Floating-point tolerance, so that a pair exactly on the threshold is not excluded.
_EPSILON = 1e-9
# Number of hash buckets for trigram counts. Any fixed ordering gives the same result, so
# collisions only affect performance.
_TRIGRAM_COUNTERS = 1 << 15

# In a block with more than CROWDED_BLOCK names, a signature is common if it occurs in more than
# FEW_HOLDERS items and FEW_ASKERS probes. Joining on any other has a bounded fan-out per name.
CROWDED_BLOCK = 1_000
FEW_HOLDERS, FEW_ASKERS = 2, 8
# Names are sorted _ORDERS times, each time by a different sample of their MinHash values.
_ORDERS = 32
_MINHASHES = 96
_MINHASHES_PER_ORDER = 16

_SIGNATURE_KEY = ["pair", "is_early"]
_OWN = ("name", "size", "bits")
_OTHER = ("similar_name", "other_size", "other_bits")


def _min_overlap(size: Column, threshold: float, with_larger: bool = False) -> Column:
    """Return the overlap needed to match any set, or one at least as large if ``with_larger``."""
    if not 0 < threshold <= 1:
        raise ValueError("a Jaccard threshold must be above 0 and at most 1")
    overlap_ratio = 2 * threshold / (1 + threshold) if with_larger else threshold
    return ceil(size * (overlap_ratio - _EPSILON))


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of sets in a block with a Jaccard similarity of at least ``threshold``.

    ``members`` has rows of (block, set, member). The result has ``block``, ``set_a``, ``set_b``,
    ``shared`` and ``jaccard``. Sets are never collected into arrays, so they may be of any size.
    """
    members = materialize(members.toDF("block", "set", "member").distinct())
    set_sizes = materialize(
        members.groupBy("block", "set").agg(count("*").alias("size"))
    )
    member_counts = members.groupBy("block", "member").agg(count("*").alias("sets"))
    # A member of only one set cannot overlap; it implicitly ranks as rarest and can be dropped.
    shared_members = materialize(
        salted_join(
            members,
            member_counts.filter(col("sets") > 1),
            ["block", "member"],
            salt_by=["set"],
        )
    )
    candidates = materialize(_find_candidate_sets(shared_members, set_sizes, threshold))
    other_members = shared_members.withColumnRenamed("set", "other")
    return (
        salted_join(other_members, candidates, ["block", "other"], salt_by=["member"])
        .join(shared_members, ["block", "set", "member"], "left_semi")
        .groupBy("block", "set", "other", "both_sizes")
        .agg(count("*").alias("shared"))
        .select(
            "block",
            least("set", "other").alias("set_a"),
            greatest("set", "other").alias("set_b"),
            "shared",
            (col("shared") / (col("both_sizes") - col("shared"))).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )


def _find_candidate_sets(
    shared_members: DataFrame, set_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Pair each ``set`` with every equal-sized or smaller ``other`` that shares a prefix member."""
    # Members are numbered from most frequent, so `left` is the suffix length including this member.
    size, suffix_length = col("size"), col("left")
    with_sizes = materialize(
        salted_join(shared_members, set_sizes, ["block", "set"], salt_by=["member"])
    )
    prefixes = materialize(
        order_within_groups(with_sizes, ["block", "set"], [-col("sets"), "member"])
        .number("left", start=1)
        .filter(suffix_length >= _min_overlap(size, threshold))
        .select("block", "member", "set", "size", "left")
    )
    other_prefixes = prefixes.filter(
        suffix_length >= _min_overlap(size, threshold, with_larger=True)
    ).toDF("block", "member", "other", "other_size", "other_left")
    total_size = size + col("other_size")
    return (
        salted_join(prefixes, other_prefixes, ["block", "member"], salt_by=["set"])
        .filter(struct("other_size", "other") < struct("size", "set"))
        .filter(
            least(suffix_length, "other_left")
            >= total_size * (threshold / (1 + threshold) - _EPSILON)
        )
        .select("block", "set", "other", total_size.alias("both_sizes"))
        .distinct()
    )


def find_similar_names(
    names: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Return one ``similar_name`` for each distinct ``name`` that has a match in its block.

    Names are compared by their trigram sets, and every reported similarity is exact. Only one
    match is needed, so matched names skip later passes. Each name is compared first with its
    neighbour in a sort order that groups near-duplicates, then with ``find_candidate_names``
    results, and finally with every name sharing a common signature, so no matching name is missed.
    Only the last pass can be quadratic in block size: when many names share words but do not match.
    """
    key = [*block, "name"]
    distinct_names = repartition_small_input(
        names.select(*key).filter(length("name") >= 3), *key
    ).distinct()
    items = materialize(with_rare_first_trigrams(materialize(distinct_names)))
    neighbours = materialize(
        order_within_groups(items, block, [array_join(reverse("grams"), ""), "name"])
        .lag(struct("name", "grams"), "previous")
        .withColumn("similar_name", col("previous.name"))
        .withColumn(
            "similarity", coalesce(jaccard("grams", "previous.grams"), lit(0.0))
        )
        .drop("previous")
    )
    is_match = col("similarity") >= threshold

    def select_best_matches(pairs: DataFrame) -> DataFrame:
        scored = _prune_candidates(pairs, block, threshold).withColumn(
            "similarity", jaccard(trigrams("name"), trigrams("similar_name"))
        )
        return last_per_key(scored, key, ["similarity", "similar_name"]).filter(
            is_match
        )

    unmatched = neighbours.filter(~is_match)
    # The MinHash pass only saves work for names it matches, and costs more per name than scanning
    # a normal-sized block. Signatures with at most CROWDED_BLOCK items are joined directly.
    common_signatures = _find_common_signatures(
        unmatched, items, block, threshold, few_holders=CROWDED_BLOCK
    )
    matches = select_best_matches(
        find_candidate_names(unmatched, items, block, threshold, common_signatures)
    )
    if not common_signatures.isEmpty():
        matches = materialize(matches)
        still_unmatched = unmatched.join(matches, key, "left_anti")
        remaining_pairs = _join_on_common_signatures(
            still_unmatched, items, block, threshold, common_signatures
        )
        matches = matches.unionByName(select_best_matches(remaining_pairs))
    return matches.unionByName(neighbours.filter(is_match).select(*matches.columns))


def with_rare_first_trigrams(names: DataFrame) -> DataFrame:
    """Add ``grams``, sorted rarest first, and ``bits``, a 64-bit bitmap of the hashed trigrams."""

    def hash_to_bucket(gram: Column | str) -> Column:
        return pmod(F.hash(gram), lit(_TRIGRAM_COUNTERS))

    def set_bit(bits: Column, gram: Column) -> Column:
        return bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(gram))
        )

    grams = names.select(explode(trigrams("name")).alias("gram"))
    bucket_counts = dict(grams.groupBy(hash_to_bucket("gram")).count().collect())
    counts_json = json.dumps(
        [bucket_counts.get(bucket, 0) for bucket in range(_TRIGRAM_COUNTERS)]
    )
    frequencies = from_json(lit(counts_json), "array<bigint>")
    grams_with_counts = transform(
        trigrams("name"),
        lambda gram: struct(frequencies[hash_to_bucket(gram)], gram.alias("gram")),
    )
    return names.withColumn("grams", sort_array(grams_with_counts)["gram"]).withColumn(
        "bits", aggregate("grams", lit(0).cast("bigint"), set_bit)
    )


def find_candidate_names(
    probes: DataFrame,
    items: DataFrame,
    block: Sequence[str],
    threshold: float,
    common_signatures: DataFrame | None = None,
) -> DataFrame:
    """Generate initial (probe, item) candidates, with a bounded number per name in large blocks.

    Pairs that share only ``common_signatures`` are included only if they are MinHash neighbours.
    """
    if common_signatures is None:
        common_signatures = _find_common_signatures(probes, items, block, threshold)
    item_sigs = _build_signatures(items, block, threshold)
    probe_sigs = _build_probe_signatures(probes, block, threshold)
    rare_item_sigs = _rename_as_other(
        item_sigs.join(common_signatures, _SIGNATURE_KEY, "left_anti")
    )
    rare_probe_sigs = probe_sigs.join(common_signatures, _SIGNATURE_KEY, "left_anti")
    pairs = rare_probe_sigs.join(
        rare_item_sigs.hint("merge"), [*_SIGNATURE_KEY, *block]
    ).select(*block, *_OWN, *_OTHER)
    if common_signatures.isEmpty():
        return pairs
    common_probe_sigs, common_item_sigs = _get_common_signatures_by_side(
        probes, items, block, threshold, common_signatures
    )
    all_common_sigs = common_item_sigs.unionByName(common_probe_sigs)
    names = items.join(
        all_common_sigs.select(*block, "name").distinct(), [*block, "name"]
    )
    neighbour_pairs = _minhash_neighbours(names, block).join(
        probes, [*block, "name"], "left_semi"
    )
    return pairs.unionByName(neighbour_pairs)


def _find_common_signatures(
    probes: DataFrame,
    items: DataFrame,
    block: Sequence[str],
    threshold: float,
    few_holders: int = FEW_HOLDERS,
) -> DataFrame:
    """Find the signatures in large blocks that are frequent among both items and probes."""

    def find_frequent(signatures: DataFrame, count_threshold: int) -> DataFrame:
        counts = signatures.groupBy(*_SIGNATURE_KEY, *block).count()
        return materialize(counts.filter(col("count") > count_threshold).drop("count"))

    large_blocks = materialize(
        items.groupBy(*block).count().filter(col("count") > CROWDED_BLOCK)
    )
    item_sigs = _build_signatures(
        items.join(large_blocks, list(block), "left_semi"), block, threshold
    )
    frequent_item_sigs = find_frequent(item_sigs, few_holders)
    probe_sigs = _build_probe_signatures(
        probes.join(frequent_item_sigs, list(block), "left_semi"), block, threshold
    )
    return find_frequent(
        probe_sigs.join(frequent_item_sigs, [*_SIGNATURE_KEY, *block], "left_semi"),
        FEW_ASKERS,
    )


def _get_common_signatures_by_side(
    probes: DataFrame,
    items: DataFrame,
    block: Sequence[str],
    threshold: float,
    common_signatures: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and item signatures, each filtered to ``common_signatures``."""
    large_blocks = common_signatures.select(*block).distinct()
    probe_sigs = _build_probe_signatures(
        probes.join(large_blocks, list(block), "left_semi"), block, threshold
    )
    item_sigs = _build_signatures(
        items.join(large_blocks, list(block), "left_semi"), block, threshold
    )
    common_probe_sigs, common_item_sigs = (
        df.join(common_signatures, _SIGNATURE_KEY, "left_semi")
        for df in (probe_sigs, item_sigs)
    )
    return common_probe_sigs, common_item_sigs


def _join_on_common_signatures(
    probes: DataFrame,
    items: DataFrame,
    block: Sequence[str],
    threshold: float,
    common_signatures: DataFrame,
) -> DataFrame:
    """Return every (probe, item) pair that shares one of the ``common_signatures``."""
    probe_sigs, item_sigs = map(
        materialize,
        _get_common_signatures_by_side(
            probes, items, block, threshold, common_signatures
        ),
    )
    return salted_join(
        repartition_small_input(probe_sigs, "name"),
        _rename_as_other(item_sigs),
        [*_SIGNATURE_KEY, *block],
        salt_by=["name"],
    )


def _build_probe_signatures(
    probes: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Build the signatures used to look up each probe's matches."""
    # The shared trigram pair is early in the shorter name, so two late signatures need not be
    # joined. Those are the ones that every store in a chain would have in common.
    lookup_flag = explode(array_distinct(array(lit(True), ~col("is_early"))))
    return _build_signatures(probes, block, threshold).withColumn(
        "is_early", lookup_flag
    )


def _rename_as_other(names: DataFrame) -> DataFrame:
    return names.withColumnsRenamed(dict(zip(_OWN, _OTHER, strict=True)))


def _minhash_neighbours(names: DataFrame, block: Sequence[str]) -> DataFrame:
    """Pair adjacent names in each MinHash sort order. Similar names are more often adjacent."""

    def minhash(seed: Column) -> Column:
        min_value = array_min(transform("grams", lambda gram: xxhash64(gram, seed)))
        return F.hex(pmod(min_value, lit(0xF00)) + 0x100)

    rng = random.Random(0)
    hash_indices = [
        rng.sample(range(_MINHASHES), _MINHASHES_PER_ORDER) for _ in range(_ORDERS)
    ]
    sort_orders = posexplode(
        from_json(lit(json.dumps(hash_indices)), "array<array<int>>")
    )
    minhashes = transform(sequence(lit(1), lit(_MINHASHES)), minhash)
    sort_key = array_join(transform("picks", lambda index: col("minhashes")[index]), "")
    with_sort_keys = materialize(
        with_pushdown_barrier(
            repartition_small_input(names, "name"),
            minhashes=minhashes,
            size=F.size("grams"),
        )
        .select("*", sort_orders.alias("order", "picks"))
        .select(*block, "order", sort_key.alias("place"), *_OWN)
    )
    ordered = order_within_groups(
        with_sort_keys, [*block, "order"], ["place", xxhash64("name", "order"), "name"]
    )
    neighbours = ordered.with_neighbours("number", struct(*_OWN), "before", "after")
    neighbour_cols = inline(array_compact(array("before", "after")))
    return neighbours.select(*block, *_OWN, neighbour_cols.alias(*_OTHER))


def _prune_candidates(
    pairs: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Prune pairs by size difference and bitmap distance, both lower bounds on differing grams."""
    min_difference = greatest(
        bit_count(col("bits").bitwiseXOR(col("other_bits"))),
        F.abs(col("size") - col("other_size")),
    )
    allowed_difference = (col("size") + col("other_size")) * (
        (1 - threshold) / (1 + threshold) + _EPSILON
    )
    may_match = (min_difference <= allowed_difference) & (
        col("name") != col("similar_name")
    )
    return pairs.filter(may_match).select(*block, "name", "similar_name").distinct()


def _build_signatures(
    items: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Hash each ``pair`` of a name's trigrams that could be the first two shared with a match."""
    size = F.size("grams")
    min_overlap = _min_overlap(size, threshold)
    early_prefix_length = size - _min_overlap(size, threshold, with_larger=True) + 2
    return (
        items.withColumns(
            {"size": size, "overlap": min_overlap, "early": early_prefix_length}
        )
        .withColumn("prefix", F.slice("grams", 1, (size - min_overlap + 2).cast("int")))
        .select("*", posexplode("prefix").alias("i", "first"))
        .select("*", posexplode("prefix").alias("j", "second"))
        # A name that can match on a single trigram also pairs each trigram with itself.
        .filter((col("i") < col("j")) | ((col("i") == col("j")) & (col("overlap") < 2)))
        .select(
            *block,
            xxhash64(*block, "first", "second").alias("pair"),
            (col("j") < col("early")).alias("is_early"),
            "name",
            "size",
            "bits",
        )
    )
