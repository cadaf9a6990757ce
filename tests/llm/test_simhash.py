"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mainstreet.llm import simhash
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_prose, generate_repetitive_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_groups_match_connected_components_of_near_duplicate_pairs(
    spark, at_both_sizes
):
    rng = random.Random(1)
    shared_prefix = generate_prose(rng, 700)
    rows = generate_repetitive_rows(1) + [
        (9_000 + i, f"{shared_prefix} {generate_prose(rng, i)}") for i in range(30)
    ]
    rows.append((9_999, "WORD after word " * 30_000))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 2
    ]
    assert any(fingerprints[left] != fingerprints[right] for left, right in near_pairs)
    component_ids = reference_components(fingerprints, near_pairs)
    actual = collect_sorted_tuples(
        simhash.near_duplicate_groups(make_documents(spark, rows))
    )
    assert [
        (i, fingerprint % 2**64, component_id)
        for i, fingerprint, component_id in actual
    ] == [(i, fingerprints[i], component_ids[i]) for i in sorted(fingerprints)]


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_self_join_emits_each_near_pair_within_a_trie_once(budget):
    leaves = generate_clustered_fingerprints(random.Random(budget), 300)
    bounds = np.array([0, 100, 101, len(leaves)])
    pair_batches = simhash.trie_self_join(
        np.array(leaves, np.uint64), bounds, budget, most_pairs=50
    )
    assert sorted(tuple(pair) for batch in pair_batches for pair in batch.T) == [
        (left, right)
        for start, end in zip(bounds, bounds[1:], strict=False)
        for left, right in combinations(range(start, end), 2)
        if hamming_distance(leaves[left], leaves[right]) <= budget
    ]


def test_splitting_oversized_tries_preserves_connected_components(spark, as_if_large):
    fingerprints = [
        value - 2**63
        for value in generate_clustered_fingerprints(random.Random(7), 600)
    ]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_sorted_tuples(
        simhash.build_hamming_edges(fingerprints_df, leaves_per_trie=10)
    )
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (6, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(2, None), (3, ""), (5, "another text")]
    deduplicated_df = simhash.drop_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_tuples(deduplicated_df) == [
        (2, None),
        (5, "a b"),
        (5, "another text"),
        (None, "c"),
    ]
    groups_df = simhash.near_duplicate_groups(make_documents(spark, rows))
    assert [
        component_id
        for component_id, in collect_sorted_tuples(groups_df, "component_id")
    ] == [2] * 2 + [5] * 5 + [None] * 2
