"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` disjoint bands of
bits. Distinct fingerprints are therefore bucketed into one trie per band and band value, and each
trie is self-joined. A trie that is too large for one task is split again by banding its remaining
bits, which also preserves every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from mainstreet.llm import arrays, frames
from mainstreet.operators.components import components
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import repartition_small_input

BITS = 64
LEAVES_PER_TRIE = 20_000

_LEAVES_PER_SHARD = 50_000
# Votes are summed in one-byte counters, eight per 64-bit addition, so larger sums could overflow.
_VOTES_PER_SUM = 255
_ONE_PER_BYTE = np.uint64(0x0101010101010101)


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``: the SimHash of the ASCII-lowercased word shingles, duplicates included.

    A bit is set if it is set in the XXH64 of more than half the shingles. A text with fewer than
    ``shingle`` words yields one shingle. Null texts and texts without words get fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + i) for i in range(shingle)))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    words = frames.words(frames.ascii_lower(frames.text_or_empty()))
    hashed_df = frames.with_struct_fields(
        documents, struct(frames.let(words, hash_shingles).alias("fingerprint"))
    )
    return hashed_df.withColumn(
        "fingerprint", arrow_udf(_majority_vote_bits, "bigint")("fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    leaves_per_trie: int = LEAVES_PER_TRIE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so all empty
    and null texts share a component. The component ID is the smallest ``doc_id`` in the connected
    component, and is null only if every ``doc_id`` in it is null.
    """
    grouped_df = _with_representatives(
        documents, shingle, max_distance, leaves_per_trie
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each ``near_duplicate_groups`` group.

    Ties on ID are broken by text hash, and rows with the same ID and text are deduplicated.
    """
    grouped_df = _with_representatives(
        documents, shingle, max_distance, LEAVES_PER_TRIE
    )
    join_keys = {
        frames.make_temp_name(): _document_key()[field] for field in ("id", "text")
    }
    representatives_df = (
        grouped_df.filter("keeper.identity = identity")
        .select("identity.*")
        .toDF(*join_keys)
    )
    deduplicated_df = documents.withColumns(join_keys).dropDuplicates(list(join_keys))
    return deduplicated_df.join(
        frames.stored(representatives_df.distinct()), list(join_keys)
    ).drop(*join_keys)


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 2,
    leaves_per_trie: int = LEAVES_PER_TRIE,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    They form the same connected components as all pairs within ``max_distance`` bits would.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be between 0 and 15 bits")
    # Any trie above this size has an unmasked bit for every band, so splitting always terminates.
    max_leaves = max(leaves_per_trie, 2 << max_distance)
    masks, skewed_df, trie_dfs = (
        {0},
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [],
    )
    while skewed_df is not None:
        refined_masks = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        masks = {mask for band_masks in refined_masks.values() for mask in band_masks}
        mask_lookup = map_from_arrays(
            lit(list(refined_masks)), lit(list(refined_masks.values()))
        )
        leaves_df = skewed_df.select(
            "fingerprint",
            explode(mask_lookup.cast("map<bigint, array<bigint>>")[col("mask")]).alias(
                "mask"
            ),
        ).withColumn("root", col("fingerprint").bitwiseAND(col("mask")))
        non_skewed_df, skewed_df = frames.split_skewed_keys(
            leaves_df.distinct() if trie_dfs else leaves_df,
            ["mask", "root"],
            max_leaves,
        )
        trie_dfs.append(non_skewed_df)
    leaves_df = reduce(DataFrame.unionByName, trie_dfs)
    num_shards = frames.get_group_count(
        leaves_df.sparkSession, leaves_df.count(), _LEAVES_PER_SHARD
    )
    build_edges = partial(_build_spanning_edges, max_distance)
    return frames.apply_to_shards(
        leaves_df,
        ["mask", "root"],
        num_shards,
        build_edges,
        "fingerprint bigint, other bigint",
    )


def _document_key() -> Column:
    return struct(
        frames.doc_id_nulls_last().alias("id"), xxhash64("text").alias("text")
    )


def _with_representatives(
    documents: DataFrame, shingle: int, max_distance: int, leaves_per_trie: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``fingerprint`` and group representative.

    The ``keeper`` column holds the ``identity`` and ``doc_id`` of the group's first row.
    """
    texts_df = repartition_small_input(
        documents.select(col("doc_id").cast("bigint"), "text")
    )
    fingerprints_df = with_fingerprints(
        texts_df.withColumn("identity", _document_key()), shingle
    )
    fingerprints_df = frames.stored(fingerprints_df.drop("text"))
    representative = F.min(struct("identity", "doc_id")).alias("keeper")
    distinct_df = frames.stored(
        fingerprints_df.groupBy("fingerprint").agg(representative)
    )
    edges_df = build_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, leaves_per_trie
    )
    components_df = components(edges_df).toDF("fingerprint", "component")
    component_or_self = {"component": coalesce("component", "fingerprint")}
    labelled_df = frames.stored(
        distinct_df.join(components_df, "fingerprint", "left").withColumns(
            component_or_self
        )
    )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("keeper").alias("keeper")
    )
    lookup_df = salted_join(
        labelled_df.drop("keeper"),
        representatives_df,
        ["component"],
        salt_by=["fingerprint"],
    )
    return salted_join(
        fingerprints_df, lookup_df, ["fingerprint"], salt_by=["identity"]
    )


def _majority_vote_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    counts = hashes.value_lengths().to_numpy().astype(np.int64)
    values = hashes.flatten().to_numpy().view(np.uint64)
    list_indices, chunk_offsets, _ = arrays.split_into_chunks(counts, _VOTES_PER_SUM)
    chunk_starts = arrays.lengths_to_offsets(counts)[list_indices] + chunk_offsets
    first_chunks = np.flatnonzero(chunk_offsets == 0)
    result = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        chunk_sums = np.add.reduceat(
            (values >> np.uint64(bit)) & _ONE_PER_BYTE, chunk_starts
        )
        votes = np.add.reduceat(
            chunk_sums.view(np.uint8).reshape(-1, 8), first_chunks, dtype=np.int64
        )
        result[counts > 0] |= (2 * votes > counts[counts > 0, None]).astype(
            np.uint8
        ) << bit
    return pa.array(result.view(np.int64).ravel())


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits into bands and return ``mask`` plus each band, as signed integers."""
    unset_bits = [
        1 << bit if bit < BITS - 1 else -1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _build_spanning_edges(max_distance: int, shard: pa.Table) -> pa.Table:
    """Self-join each trie in a shard and link every leaf to the first leaf of its component."""
    keys = [
        shard[name].to_numpy().view(np.uint64)
        for name in ("fingerprint", "root", "mask")
    ]
    order = np.lexsort(keys)
    leaves, *trie_keys = (key[order] for key in keys)
    bounds = np.append(np.flatnonzero(arrays.is_group_start(*trie_keys)), len(leaves))
    parents = np.arange(len(leaves))
    for pairs in trie_self_join(leaves, bounds, max_distance):
        while (pairs := pairs[:, parents[pairs[0]] != parents[pairs[1]]]).size:
            roots = parents[pairs]
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            parents = arrays.find_roots(parents)
    leaves, has_parent = leaves.view(np.int64), parents != np.arange(len(leaves))
    return pa.table(
        {"fingerprint": leaves[has_parent], "other": leaves[parents[has_parent]]}
    )


def trie_self_join(
    leaves: np.ndarray, bounds: np.ndarray, max_distance: int, most_pairs: int = 1 << 15
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs of each trie within ``max_distance`` bits, as two rows of indices.

    Each trie is a sorted slice of distinct leaves between consecutive ``bounds``, and each node is
    a range of that slice. Node pairs are traversed together, one bit per level. Taking different
    branches adds 1 to a pair's distance, and the pair is pruned once that exceeds ``max_distance``.
    Traversal is depth-first, in batches of at most ``most_pairs`` pairs, to bound memory use.
    """
    zero_prefix_counts = np.zeros((BITS, len(leaves) + 1), np.int32)
    for bit in range(BITS):
        np.cumsum(
            leaves >> np.uint64(bit) & np.uint64(1) == 0,
            out=zero_prefix_counts[bit, 1:],
        )

    def get_children(bit: int, low: np.ndarray, high: np.ndarray) -> list[tuple]:
        middle = low + zero_prefix_counts[bit, high] - zero_prefix_counts[bit, low]
        return [(0, low, middle), (1, middle, high)]

    low, high = bounds[:-1], bounds[1:]
    pending = [
        (BITS - 1, np.stack([low, high, low, high, np.zeros_like(low)], dtype=np.int32))
    ]
    while pending:
        bit, pairs = pending.pop()
        if pairs.shape[1] > most_pairs:
            pending += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
        elif bit < 0:
            yield pairs[[0, 2]]
        elif pairs.size:
            child_pairs = np.hstack(
                [
                    np.stack([*left, *right, pairs[4] + (left_bit != right_bit)])
                    for left_bit, *left in get_children(bit, *pairs[0:2])
                    for right_bit, *right in get_children(bit, *pairs[2:4])
                ]
            )
            left_low, left_high, right_low, right_high, distances = child_pairs
            is_nonempty = (left_low < left_high) & (right_low < right_high)
            # Drop leaf self-pairs and symmetric duplicates.
            is_ordered = left_low < right_high - 1
            pending.append(
                (
                    bit - 1,
                    child_pairs[
                        :, is_nonempty & is_ordered & (distances <= max_distance)
                    ],
                )
            )
