"""Tests that check the similarity searches against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from mainstreet.operators import similarity as searches
from mainstreet.operators.similarity import (
    find_candidate_names,
    find_similar_names,
    find_similar_sets,
    with_rare_first_trigrams,
)
from mainstreet.plans.businesses import similar_business_names
from mainstreet.runtime import materialize
from tests.by_hand import group_rows, extract_zip
from tests.helpers import make_df, collect_rows, collect_sorted_tuples


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_sets_matches_brute_force(spark, threshold):
    rng = random.Random(8)
    sets = {
        (block, f"s{number:02d}"): {
            "sponsored",
            *rng.choices("abcdefghijkl", k=number % 9),
        }
        | ({f"own{number}"} if number % 4 == 0 else set())
        for block in ("nj", "ny")
        for number in range(70)
    }
    member_rows = [
        (*key, member) for key, members in sets.items() for member in members
    ] * 2
    df = make_df(spark, "block string, id string, member string", member_rows)
    assert collect_sorted_tuples(find_similar_sets(df, threshold)) == [
        (*a, b[1], len(sets[a] & sets[b]), jaccard_similarity(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if a[0] == b[0] and jaccard_similarity(sets[a], sets[b]) >= threshold
    ]


def assert_similar_name_matches(
    actual_rows: list[dict],
    names: list[dict],
    blocking_keys: list[str],
    threshold: float,
):
    expected = {}
    for rows in group_rows(names, *blocking_keys).values():
        texts = {row["name"] for row in rows if len(row["name"] or "") >= 3}
        trigrams = {
            text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts
        }
        block = tuple(rows[0][key] for key in blocking_keys)
        for a, b in combinations(texts, 2):
            if (
                similarity := jaccard_similarity(trigrams[a], trigrams[b])
            ) >= threshold:
                expected.setdefault((*block, a), {})[b] = similarity
                expected.setdefault((*block, b), {})[a] = similarity
    actual = group_rows(actual_rows, *blocking_keys, "name")
    assert actual.keys() == expected.keys()
    for key, (row,) in actual.items():
        assert row["similarity"] == expected[key][row["similar_name"]]


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similar_names_matches_brute_force(spark, threshold):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abcd 🔧", k=rng.randrange(2, 22))) for _ in range(250)
    ]
    texts += [text + "x" for text in texts[:80]] + [
        "zzz",
        "zzzz",
        "yyy",
        "yyyw",
        "",
        None,
    ]
    texts += [f"the very same chain of stores no {number}" for number in range(100)]
    names = [{"zip": rng.choice("12"), "name": text} for text in texts * 2]
    result = find_similar_names(
        make_df(spark, "zip string, name string", names), ["zip"], threshold
    )
    assert_similar_name_matches(collect_rows(result), names, ["zip"], threshold)


def test_large_store_chain_avoids_all_pairs_comparison(spark, as_if_large):
    """Brute force would compare over a billion pairs, whether names match or narrowly miss."""
    rng = random.Random(12)
    ideographs = [chr(code) for code in range(0x4E00, 0x9F00)]
    names = [
        (
            str(length),
            "the very same shop no " + "".join(rng.choices(ideographs, k=length)),
        )
        for length in (2, 4)
        for _ in range(50_000)
    ]
    result = find_similar_names(
        make_df(spark, "zip string, name string", names), ["zip"], 0.8
    )
    match_counts = dict(collect_sorted_tuples(result.groupBy("zip").count()))
    assert (
        match_counts["2"] == len(set(names[:50_000])) and match_counts.get("4", 0) < 100
    )


def test_similar_business_names(spark, data_dir, by_hand, as_if_large):
    names = [
        dict(
            row,
            zip_code=extract_zip(row["address"]),
            name=(row["business_name"] or "").lower(),
        )
        for row in by_hand.usable()
        if extract_zip(row["address"])
    ]
    assert_similar_name_matches(
        collect_rows(similar_business_names(spark, data_dir)),
        names,
        ["state", "zip_code"],
        0.8,
    )


def generate_common_word_names(count: int) -> list[str]:
    rng = random.Random(13)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstu", k=3 + n % 6)) for n in range(60)
    ]
    return sorted({" ".join(rng.sample(words, 4)) for _ in range(count)})


def test_candidate_count_scales_about_linearly_for_common_word_names(spark):
    def count_candidates(num_names: int) -> int:
        names = make_df(
            spark,
            "zip int, name string",
            [(1, n) for n in generate_common_word_names(num_names)],
        )
        trigrams_df = materialize(with_rare_first_trigrams(materialize(names)))
        return find_candidate_names(trigrams_df, trigrams_df, ["zip"], 0.8).count()

    assert count_candidates(10_000) < 2.2 * count_candidates(5_000)


def test_full_recall_in_large_block_of_common_word_names(spark, as_if_large):
    full_names = generate_common_word_names(6_000)
    # A truncated name has no unique trigram, and its similarity is near the threshold.
    names = sorted({*full_names, *(name[:-4] for name in full_names[::15])})
    trigram_sets = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    vocabulary = {
        trigram: index for index, trigram in enumerate(set().union(*trigram_sets))
    }
    incidence = np.zeros((len(names), len(vocabulary)), np.float32)
    for row, trigrams in zip(incidence, trigram_sets, strict=True):
        row[[vocabulary[trigram] for trigram in trigrams]] = 1
    sizes = incidence.sum(axis=1)
    match_counts = (9 * (incidence @ incidence.T) >= 4 * (sizes[:, None] + sizes)).sum(
        axis=1
    ) - 1
    expected = {name for name, count in zip(names, match_counts, strict=True) if count}

    df = make_df(spark, "zip int, name string", [(1, name) for name in names])
    actual = {
        name
        for (name,) in collect_sorted_tuples(
            find_similar_names(df, ["zip"], 0.8), "name"
        )
    }
    assert actual == expected and len(expected) > 102


def test_full_recall_in_large_block_without_rare_trigrams(spark, at_both_sizes):
    rng = random.Random(14)
    names = [
        {"zip": "1", "name": "".join(rng.choices("abcd", k=22))} for _ in range(1_500)
    ]
    result = find_similar_names(
        make_df(spark, "zip string, name string", names), ["zip"], 0.55
    )
    assert_similar_name_matches(collect_rows(result), names, ["zip"], 0.55)


@pytest.mark.parametrize("crowd, rounds", [(searches.CROWDED_BLOCK, 0), (20, 1)])
def test_minhash_search_runs_only_for_high_frequency_signatures(
    spark, monkeypatch, crowd, rounds
):
    original_neighbours = searches._minhash_neighbours
    calls = []

    def spy_neighbours(*args):
        calls.append(args)
        return original_neighbours(*args)

    monkeypatch.setattr(searches, "CROWDED_BLOCK", crowd)
    monkeypatch.setattr(searches, "_minhash_neighbours", spy_neighbours)
    rng = random.Random(15)
    names = [
        {"zip": "1", "name": "".join(rng.choices("abcd", k=14))} for _ in range(1_100)
    ]
    result = find_similar_names(
        make_df(spark, "zip string, name string", names), ["zip"], 0.6
    )
    assert_similar_name_matches(collect_rows(result), names, ["zip"], 0.6)
    assert len(calls) == rounds
