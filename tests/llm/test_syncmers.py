"""Test closed syncmer anchors and fingerprints against their definition."""

import random

import pytest
from pyspark.sql.functions import col, xxhash64

from mainstreet.llm import syncmers
from tests.helpers import make_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_documents, generate_prose


@pytest.mark.parametrize(
    "k, s, symbol", [(5, 1, syncmers.WORDS), (12, 4, syncmers.CHARACTERS)]
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s, symbol):
    text = generate_prose(random.Random(k), 300) + " same" * 8
    symbols = text.split() if symbol == syncmers.WORDS else list(text)
    smers = [(i, symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    symbol_hashes = [xxhash64(col("part")[i]) for i in range(s)]
    smers_df = make_df(spark, "i int, part array<string>", smers)
    smers_df = smers_df.select(
        "i", xxhash64(*symbol_hashes) if s > 1 else symbol_hashes[0]
    )
    smer_hashes = [smer_hash for _, smer_hash in collect_sorted_tuples(smers_df)]
    expected = [
        i
        for i in range(len(symbols) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    fingerprints_df = syncmers.with_fingerprints(
        make_numbered_documents(spark, [text]), k=k, s=s, symbol=symbol
    )
    assert [
        position
        for position, in collect_sorted_tuples(
            syncmers.anchors(fingerprints_df), "position"
        )
    ] == expected
    assert max(b - a for a, b in zip(expected, expected[1:], strict=False)) <= k - s


def test_passage_anchors_are_shift_invariant(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 80)
    documents_df = make_numbered_documents(
        spark,
        [passage, f"{generate_prose(rng, 33)} {passage} {generate_prose(rng, 20)}"],
    )
    anchors = set(
        collect_sorted_tuples(
            syncmers.anchors(syncmers.with_fingerprints(documents_df))
        )
    )
    shifted_anchors = {
        (1, anchor, position + 33)
        for doc_id, anchor, position in anchors
        if doc_id == 0
    }
    assert len(shifted_anchors) > 15 and shifted_anchors <= anchors


def test_fingerprint_similarity_approximates_jaccard_similarity(spark):
    rng = random.Random(2)
    a, b, c = (generate_prose(rng, 20_000) for _ in range(3))
    x, y, z = (
        "".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(900)) for _ in range(3)
    )
    pairs = [
        (a, a),
        (f"{a} {b}", f"{c} {a}"),
        (x + y, x + z),
        (a, b),
        (None, ""),
        ("a", "b"),
    ]
    pairs_df = make_df(
        spark, "i int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    similarity = syncmers.fingerprint_similarity(
        syncmers.fingerprint("a"), syncmers.fingerprint("b")
    )
    actual = [
        value
        for _, value in collect_sorted_tuples(
            pairs_df.select("i", similarity.alias("near"))
        )
    ]
    assert actual == pytest.approx([1, 1 / 3, 1 / 3, 0, 1, 0], abs=0.03)


def test_non_blank_edge_case_texts_have_distinct_fingerprints(spark):
    rows = collect_rows(
        syncmers.with_fingerprints(make_numbered_documents(spark, EDGE_CASE_TEXTS * 2))
    )
    n_blank_texts = 3
    assert (
        len({row["fingerprint"] for row in rows})
        == len(EDGE_CASE_TEXTS) - n_blank_texts + 1
    )
