"""Test tokenization and sequence packing against reference tokenizers run on unchunked text."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mainstreet.llm import byte_bpe, packing
from mainstreet.llm.vocabulary import read_vocabulary
from mainstreet.llm.word_tokens import WordTokenizer
from tests.by_hand import group_rows
from tests.helpers import make_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    generate_prose,
)

EDGE_CASE_TEXT = (
    st.text(" \n\t\x1c\x85\xa0 'slStré́Σ1.,!<|>😀", max_size=60) | st.text()
)


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def library_bpe():
    lines = map(bytes.split, read_vocabulary(byte_bpe.RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def chunking_codec():
    return byte_bpe.Codec(read_vocabulary(byte_bpe.RANK_FILE), chunk_chars=3)


@pytest.fixture(scope="module", params=[packing.TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = read_vocabulary(request.param)
    return WordTokenizer(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=1_000, deadline=None)
@given(EDGE_CASE_TEXT)
def test_chunked_encoding_matches_unchunked(library_bpe, chunking_codec, text):
    assert unpack_token_ids(chunking_codec.encode(text)) == library_bpe.encode_ordinary(
        text
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, library_bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 100_000),
        "q" * 300_000,
        "a" + " " * 90_000,
    ]
    rows = collect_rows(
        byte_bpe.decode(byte_bpe.encode(make_numbered_documents(spark, texts)))
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert unpack_token_ids(row["ids"]) == library_bpe.encode_ordinary(text)
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["ids"]) // 4,
            text.encode(),
        )


def test_very_long_whitespace_run_round_trips():
    codec = byte_bpe.Codec(read_vocabulary(byte_bpe.RANK_FILE))
    text = "a" + " \n" * 1_100_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library_bpe):
    partial_char_ids = np.array(library_bpe.encode_ordinary("😀")[:1], "<u4").tobytes()
    encoded_df = make_df(
        spark,
        "id int, ids binary",
        enumerate([partial_char_ids, None, b"\xff" * 4, b"\x01"]),
    )
    actual = [
        decoded
        for _, decoded in collect_sorted_tuples(
            byte_bpe.decode(encoded_df), "id", "decoded"
        )
    ]
    assert actual == ["😀".encode()[:3], b"", None, None]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1, max_size=4
    )
)
def test_cached_word_tokenizer_matches_reference(tokenizers, texts):
    word_tokenizer, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        unpack_token_ids(ids)
        for ids in word_tokenizer.encode(pa.array(texts)).to_pylist()
    ] == expected


def test_karmarkar_karp_matches_known_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.karmarkar_karp(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(packing.karmarkar_karp(sizes, 3), sizes)) == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(set(packing.fit(np.array([8, 7, 6, 5, 4]), capacity=15))) == 3


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), min_size=1, max_size=150),
    st.integers(1, 130),
    st.integers(1, 9),
)
def test_packing_plan_uses_minimum_number_of_windows(lengths, capacity, n_copies):
    lengths = np.array(lengths * n_copies)
    bounds, window_ids = packing.plan_packing(lengths, capacity, max_padding=0)
    assert set(np.cumsum(lengths)) <= set(bounds)
    assert np.bincount(window_ids, np.diff(bounds)).max() <= capacity
    assert window_ids.max() + 1 == -(-lengths.sum() // capacity)


def test_packs_each_token_exactly_once_with_low_padding(spark):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        generate_prose(rng, rng.randint(1, 1_500)) for _ in range(300)
    ]
    texts.append(generate_prose(rng, 60_000))
    packed_df = packing.pack(make_numbered_documents(spark, texts), block_bytes=600_000)
    rows = collect_rows(packed_df)

    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(packing.TOKENIZER_FILE))
    for doc_id, text in enumerate(texts):
        expected = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        actual = []
        for row in sorted(
            (r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]
        ):
            assert (row["start"], row["doc_tokens"]) == (len(actual), len(expected))
            actual += unpack_token_ids(row["ids"])
        assert actual == expected

    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.assemble_sequences(packed_df))
    }
    for sequence_rows in group_rows(rows, "sequence_id").values():
        token_bytes = b""
        for row in sorted(sequence_rows, key=lambda r: r["offset"]):
            assert (4 * row["offset"], 4 * row["length"]) == (
                len(token_bytes),
                len(row["ids"]),
            )
            token_bytes += row["ids"]
        assert sequences[sequence_rows[0]["sequence_id"]]["ids"] == token_bytes.ljust(
            4 * 2048, b"\0"
        )
    assert sum(row["length"] for row in rows) > 0.98 * 2048 * len(sequences)
    repacked_df = packing.pack(
        make_numbered_documents(spark, texts).repartition(5), block_bytes=600_000
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    packed_df = packing.pack(make_documents(spark, [(1, "a"), (1, "a"), (None, None)]))
    assert collect_sorted_tuples(packed_df, "doc_id", "length") == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
