"""Substring deduplication: remove word sequences seen earlier in the corpus, by prefix doubling.

A window can repeat only if both its halves do (Karp, Miller and Rosenberg, 1972). All short windows
are therefore counted first, and only those that repeat are extended to twice their length. Doubling
stops when no candidates remain, or at the target length: every longer repeat is a run of repeated
windows of that length, so further levels would not remove any more words.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from mainstreet.llm import arrays
from mainstreet.llm.arrays import Texts
from mainstreet.llm.blocks import BLOCK_BYTES, BlockTable
from mainstreet.llm.census import DuplicateSpec, find_duplicate_occurrences

# Before the last level, a hash collision only keeps a false candidate for one more level, so a
# 32-bit hash with no position is enough. The last level determines removals and compares 96 bits.
_REPEATED_WINDOWS_SPEC = DuplicateSpec(
    {"name": "int"}, key=("name",), returned=("name",)
)
_LATER_OCCURRENCES_SPEC = DuplicateSpec(
    {"name": "bigint", "half": "int", "doc_id": "bigint", "tie": "int", "start": "int"},
    key=("name", "half"),
    returned=("start",),
    order=("doc_id", "tie"),
)
_BYTES_PER_WORD = 5
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    shortest: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means a smaller
    ``doc_id`` or an earlier start in the same text, based on the original input. Rows that share an
    ID are ordered by text hash, and among duplicate rows one is treated as the first. Doubling
    starts from windows of at least ``shortest`` words, which affects only performance.

    Adds ``n_words``, ``n_removed``, ``removed`` (spans of word positions, end exclusive) and
    ``kept_text``, which omits those words and their trailing whitespace. Texts shorter than the
    window are unchanged, and null texts become empty strings.
    """
    if min(window, shortest) < 1:
        raise ValueError("windows must have at least one word")
    blocks = BlockTable(documents, block_bytes)
    duplicates_df = None
    num_candidates = blocks.size // _BYTES_PER_WORD
    for length in get_level_lengths(window, shortest):
        is_last_level = length == window
        spec, list_windows = (
            (_LATER_OCCURRENCES_SPEC, _list_full_windows)
            if is_last_level
            else (_REPEATED_WINDOWS_SPEC, _list_short_windows)
        )
        duplicates_df = find_duplicate_occurrences(
            spec, blocks, partial(list_windows, length), num_candidates, duplicates_df
        )
        num_candidates = duplicates_df.agg(F.sum(size(*spec.returned))).first()[0]
        if not num_candidates:
            break
    return blocks.annotate(
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
        duplicates_df.toDF("block", "start"),
    )


def get_level_lengths(window: int, shortest: int) -> list[int]:
    """Return the window length at each level. Halves of an odd-length window overlap by a word."""
    lengths = [window]
    while lengths[0] > (half_length := (lengths[0] + 1) // 2) >= shortest:
        lengths.insert(0, half_length)
    return lengths


class _Words(NamedTuple):
    """A block's words, indexed across all texts. ``bounds`` holds each text's first word index."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Words":
        texts = Texts.of(block["text"])
        starts, ends = arrays.runs(texts.word_bytes(), texts.bounds)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def _find_candidate_windows(
    words: _Words, length: int, survivors: pa.Table | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, hashes and first-half hashes of the candidate windows.

    If ``survivors`` (the previous level's repeated hashes) is given, both halves must be in it.
    """
    half_length = (length + 1) // 2
    num_words = len(words.starts)
    start_limits = np.maximum(words.bounds[1:] - length + 1, words.bounds[:-1])
    starts = np.flatnonzero(
        arrays.spans_to_mask(words.bounds[:-1], start_limits, num_words)
    )
    half_hashes = arrays.hash_spans(words.texts.data, words.starts, words.ends)
    for prev_length, next_length in pairwise(get_level_lengths(half_length, 1)):
        half_hashes = arrays.extend_window_hashes(half_hashes, prev_length, next_length)
    if survivors is not None:
        repeated_hashes = pc.list_flatten(survivors["name"])
        is_repeated = pc.is_in(half_hashes.astype(np.int32), repeated_hashes).to_numpy(
            zero_copy_only=False
        )
        starts = starts[
            is_repeated[starts] & is_repeated[starts + length - half_length]
        ]
    return (
        starts,
        arrays.combine_hashes(
            half_hashes[starts], half_hashes[starts + length - half_length]
        ),
        half_hashes[starts],
    )


def _list_short_windows(
    length: int, block: pa.Table, survivors: pa.Table | None = None
):
    _, hashes, _ = _find_candidate_windows(_Words.of(block), length, survivors)
    return hashes, {"name": hashes.astype(np.int32)}


def _list_full_windows(length: int, block: pa.Table, survivors: pa.Table | None = None):
    words = _Words.of(block)
    starts, hashes, half_hashes = _find_candidate_windows(words, length, survivors)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return hashes, {
        "name": hashes.astype(np.int64),
        "half": half_hashes.astype(np.int32),
        "doc_id": block["doc_id"].to_numpy()[text_indices],
        "tie": block["tie"].to_numpy()[text_indices],
        "start": starts.astype(np.int32),
    }


def _remove_duplicate_spans(window: int, block: pa.Table, repeats: pa.Table) -> dict:
    words = _Words.of(block)
    window_starts = pc.list_flatten(repeats["start"]).to_numpy()
    span_starts, span_ends = arrays.runs(
        arrays.spans_to_mask(window_starts, window_starts + window, len(words.starts)),
        words.bounds,
    )
    texts = words.texts
    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
    byte_ends = np.minimum(
        next_word_starts, texts.bounds[texts.owners(byte_starts) + 1]
    )
    cumulative_removed = arrays.lengths_to_offsets(span_ends - span_starts)[
        np.searchsorted(span_starts, words.bounds)
    ]
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(cumulative_removed),
        "removed": arrays.group_spans_by_text(span_starts, span_ends, words.bounds),
        "kept_text": texts.without(byte_starts, byte_ends).to_arrow().view(pa.string()),
    }
