"""Test word- and byte-level exact deduplication against a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstreet.llm.arrays import Texts
from mainstreet.llm.blocks import BlockTable
from mainstreet.llm.run_length_index import RunLengthIndex
from mainstreet.llm.substring_dedup import get_level_lengths, remove_repeated_words
from mainstreet.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import get_executed_plan, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    make_numbered_documents,
    generate_prose,
    generate_repetitive_rows,
)


def find_repeated_positions(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, set[int]]:
    seen = set()
    removed = {doc_id: set() for doc_id in sequences}
    for doc_id, items in sorted(sequences.items()):
        for start in range(len(items) - window + 1):
            if items[start : start + window] in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(items[start : start + window])
    return removed


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall("[^ \t-\r]+", text or ""))


@pytest.mark.parametrize("window, shortest", [(20, 5), (11, 2), (1, 1)])
def test_removes_repeated_words(spark, window, shortest):
    rows = generate_repetitive_rows(window)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    removed_by_doc = find_repeated_positions(words_by_doc, window)
    result = collect_rows(
        remove_repeated_words(make_documents(spark, rows), window, shortest, 5_000)
    )
    assert sorted(row["doc_id"] for row in result) == sorted(words_by_doc)
    for row in result:
        words, removed = words_by_doc[row["doc_id"]], removed_by_doc[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["removed"] == positions_to_spans(removed)
        assert split_words(row["kept_text"]) == tuple(
            w for i, w in enumerate(words) if i not in removed
        )
        assert removed or row["kept_text"] == (row["text"] or "")


def test_level_lengths_double_up_to_window_size():
    assert get_level_lengths(20, 5) == [5, 10, 20]
    assert get_level_lengths(50, 5) == [7, 13, 25, 50]
    assert get_level_lengths(3, 5) == [3]


@pytest.mark.parametrize("length, crowd", [(100, 8_192), (100, 2), (30, 3), (8, 8_192)])
def test_removes_repeated_bytes(spark, as_if_large, length, crowd):
    rows = generate_repetitive_rows(length + crowd)
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in rows}
    removed_by_doc = find_repeated_positions(bytes_by_doc, length)
    result = collect_rows(
        remove_repeated_bytes(make_documents(spark, rows), length, False, 5_000, crowd)
    )
    assert sorted(row["doc_id"] for row in result) == sorted(bytes_by_doc)
    for row in result:
        doc_bytes, removed = bytes_by_doc[row["doc_id"]], removed_by_doc[row["doc_id"]]
        assert row["removed"] == positions_to_spans(removed)
        assert row["kept"] == bytes(
            byte for pos, byte in enumerate(doc_bytes) if pos not in removed
        )


def test_deduplicates_long_texts_without_truncation(spark):
    long_text = generate_prose(random.Random(1), 150_000)
    docs_df = make_numbered_documents(
        spark, [long_text, f"New {long_text} end", "z" * 1_000_000, "go " * 200_000]
    )
    by_word = collect_sorted_tuples(
        remove_repeated_words(docs_df), "doc_id", "kept_text"
    )
    assert [text for _, text in by_word] == [
        long_text,
        "New end",
        "z" * 1_000_000,
        "go ",
    ]
    by_byte = collect_sorted_tuples(remove_repeated_bytes(docs_df), "doc_id", "kept")
    assert [kept for _, kept in by_byte] == [
        long_text.encode(),
        b"New  end",
        b"z",
        b"go ",
    ]


def test_whole_characters_option_removes_partial_utf8_sequences(spark):
    passage = generate_prose(random.Random(2), 40)
    docs_df = make_numbered_documents(spark, [f"é{passage}é", f"<©{passage}è>"])
    assert collect_sorted_tuples(remove_repeated_bytes(docs_df), "doc_id", "kept")[
        1
    ] == (1, b"<\xc2\xa8>")
    whole_chars_df = remove_repeated_bytes(docs_df, whole_characters=True)
    assert collect_sorted_tuples(whole_chars_df, "doc_id", "kept")[1] == (1, b"<>")


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_keeps_one_copy_of_duplicate_rows_and_orders_null_ids_last(spark, remove):
    first, second = (generate_prose(random.Random(seed), 50) for seed in (3, 4))
    rows = [(1, first), (1, first), (None, second), (9, second), (9, None)]
    result = remove(make_documents(spark, rows), block_bytes=300)
    span_counts = collect_sorted_tuples(result.selectExpr("doc_id", "size(removed)"))
    assert span_counts == [(1, 0), (1, 1), (9, 0), (9, 0), (None, 1)]
    assert (
        "Bucketed: true" in get_executed_plan(result)
        and get_executed_plan(result).count("Exchange") == 1
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [(7, "the same row")] * 2_000 + [(i, "other row") for i in range(4_000)]
    blocks = BlockTable(make_documents(spark, rows), block_bytes=20_000)
    sizes = collect_sorted_tuples(
        blocks.scan(lambda block: pa.table({"n": [len(block)]}), "n bigint")
    )
    assert sum(size for size, in sizes) == 6_000 and sizes[-1] < (400,)


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=6))
def test_matching_statistics_give_longest_common_prefix_with_preceding_suffix(texts):
    index = RunLengthIndex(Texts.of(pa.array(texts)))
    symbols = [symbol for text in texts for symbol in (*text.encode(), -1)] + [-2]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    statistics = [
        row for batch in index.matching_statistics() for row in np.column_stack(batch)
    ]
    assert len(statistics) == sum(map(len, texts))
    for position, source, length in statistics:
        assert source == suffix_array[suffix_array.index(position) - 1]
        assert (
            symbols[position : position + length] == symbols[source : source + length]
        )
        assert symbols[position + length] in {-1, *symbols} - (
            {symbols[source + length]} - {-1}
        )


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_prose(random.Random(5), 60)
    single_index, repeated_index = (
        RunLengthIndex(Texts.of(pa.array([text] * copies))) for copies in (1, 50)
    )
    assert repeated_index.run_count <= single_index.run_count + 2
