"""Exact substring deduplication using sharded run-length indexes.

Instead of indexing the whole corpus, it is sharded so that equal substrings are co-located:

1. Each substring of the target length gets an anchor: its minimizer, the smallest hash among its
   shorter windows. Consecutive substrings with the same anchor form a phrase.
2. Phrases with a unique anchor cannot match and are not shuffled. The rest are shuffled and
   deduplicated, keeping the earliest position.
3. Skewed anchors with too many distinct phrases are split using wider anchors, up to the full
   substring length.
4. A run-length index is built for each shard of anchors. Its matching statistics link the
   occurrences of each substring, which identifies the first occurrence.
5. All substrings in the shuffled phrases are removed, except for first occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from mainstreet.llm import arrays
from mainstreet.llm.arrays import Texts
from mainstreet.llm.blocks import BLOCK_BYTES, BlockTable
from mainstreet.llm.census import DuplicateSpec, find_duplicate_occurrences
from mainstreet.llm.frames import (
    apply_to_shards,
    get_group_count,
    split_skewed_keys,
    stored,
)
from mainstreet.llm.run_length_index import RunLengthIndex

PHRASES_PER_ANCHOR = 8_192
PHRASES_PER_SHARD = 1_500

_STRINGS_PER_PHRASE = 127
_STRINGS_PER_STEP = 1 << 15
# Anchor width relative to substring length. Narrow anchors give fewer phrases; wide ones cut skew.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.84, 1)
_MIN_ANCHOR_WIDTH = 8

_SHARED_ANCHORS_SPEC = DuplicateSpec(
    {"anchor": "bigint", "start": "int", "strings": "tinyint"},
    key=("anchor",),
    returned=("anchor", "start", "strings"),
)
# Sort key for corpus order. `start` is a phrase's offset in the concatenated texts of its block.
_POSITION_COLUMNS = ("doc_id", "tie", "block", "start")
_PHRASES_SCHEMA = (
    "anchor bigint, phrase binary, doc_id bigint, tie int, block int, start int"
)
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    phrases_per_anchor: int = PHRASES_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id`` or a smaller offset in the same text.
    Occurrences may overlap, are evaluated on the unmodified input, and never span texts. Rows with
    the same id are ordered by text hash, and one of any duplicate rows is treated as the first.
    Hashes are only used for partitioning: all matches are byte-exact.

    Adds ``removed`` (maximal byte ranges, end exclusive) and ``kept`` (the remaining bytes). With
    ``whole_characters``, partially removed characters are dropped entirely so ``kept`` can be cast
    to a string. Texts shorter than ``length`` are unchanged; null texts become empty.
    """
    if length < _MIN_ANCHOR_WIDTH:
        raise ValueError(f"strings must have at least {_MIN_ANCHOR_WIDTH} bytes")
    widths = {
        max(round(length * ratio), _MIN_ANCHOR_WIDTH) for ratio in _ANCHOR_WIDTH_RATIOS
    }
    initial_width, *larger_widths = sorted(widths)
    blocks = BlockTable(documents, block_bytes)
    estimated_phrases = 2 * blocks.size // (length - initial_width + 2)
    shared = find_duplicate_occurrences(
        _SHARED_ANCHORS_SPEC,
        blocks,
        partial(_list_anchors, length, initial_width),
        estimated_phrases,
    )

    phrase_dfs = [
        _deduplicate_phrases(
            blocks.scan(
                partial(_extract_shared_phrases, length), _PHRASES_SCHEMA, shared
            )
        )
    ]
    for width in larger_widths:
        phrase_dfs[-1], skewed_df = split_skewed_keys(
            phrase_dfs[-1], ["anchor"], phrases_per_anchor
        )
        if skewed_df is None:
            break
        phrase_dfs.append(
            _deduplicate_phrases(
                skewed_df.mapInArrow(
                    partial(_resplit_phrases, length, width), _PHRASES_SCHEMA
                )
            )
        )
    phrases = reduce(DataFrame.unionByName, phrase_dfs)

    num_shards = get_group_count(blocks.spark, phrases.count(), PHRASES_PER_SHARD)
    schema = "block int, start array<int>, strings array<tinyint>"
    first_occurrences = stored(
        apply_to_shards(
            phrases,
            ["anchor"],
            num_shards,
            partial(_find_first_occurrences, length),
            schema,
        )
    )
    annotations = first_occurrences.withColumn("is_original", lit(True)).unionByName(
        shared.drop("anchor").withColumn("is_original", lit(False))
    )
    return blocks.annotate(
        partial(_remove_duplicate_spans, length, whole_characters),
        _RESULT_SCHEMA,
        annotations,
    )


def _split_into_phrases(
    texts: Texts, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each phrase's anchor, start and substring count, using ``width``-byte anchors."""
    ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    is_valid_start = arrays.spans_to_mask(texts.bounds[:-1], ends, len(texts.data))
    windows = arrays.sliding_uint64(texts.data)
    num_substrings = max(len(texts.data) - length + 1, 0)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_substrings, _STRINGS_PER_STEP):
        batch_end = min(batch_start + _STRINGS_PER_STEP, num_substrings)
        hashes = arrays.extend_window_hashes(
            arrays.mix64(windows[batch_start : batch_end + length - 8].copy()), 8, width
        )
        hashes |= np.uint64(1)
        # Anchors are odd, so zero can mark substrings that cross a text boundary.
        minimizers = (
            _sliding_minimum(hashes, length - width + 1)
            * is_valid_start[batch_start:batch_end]
        )
        is_phrase_start = arrays.is_group_start(minimizers)
        # A phrase can match itself only if its anchor repeats within it. Split off its first
        # substring in that case, so the anchor is counted as a duplicate.
        boundaries = np.flatnonzero(is_phrase_start)
        repeat_positions = np.flatnonzero(
            (hashes[length - width :] == minimizers) & ~is_phrase_start
        )
        is_phrase_start[
            boundaries[np.searchsorted(boundaries, repeat_positions) - 1] + 1
        ] = True
        boundaries = np.flatnonzero(is_phrase_start)
        starts.append(boundaries + batch_start)
        anchors.append(minimizers[boundaries])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    substring_counts = np.diff(starts, append=num_substrings) * (anchors != 0)
    phrase_indices, chunk_offsets, substring_counts = arrays.split_into_chunks(
        substring_counts, _STRINGS_PER_PHRASE
    )
    return (
        anchors[phrase_indices],
        starts[phrase_indices] + chunk_offsets,
        substring_counts,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _list_anchors(length: int, width: int, block: pa.Table):
    anchors, starts, substring_counts = _split_into_phrases(
        Texts.of(block["text"]), length, width
    )
    return anchors, {
        "anchor": anchors.astype(np.int64),
        "start": starts.astype(np.int32),
        "strings": substring_counts.astype(np.int8),
    }


def _flatten_columns(notes: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(notes[name]).to_numpy().astype(np.int64) for name in names]


def _build_phrase_table(
    rows: pa.Table,
    texts: Texts,
    anchors: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Build a table of phrases sliced from ``texts``. ``rows`` holds each text's position."""
    text_indices = texts.owners(starts)
    data = texts.data.tobytes()
    positions = rows.select(_POSITION_COLUMNS).take(text_indices)
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    block_offsets = positions["start"].to_numpy() + starts - texts.bounds[text_indices]
    return pa.table(
        {
            "anchor": anchors.astype(np.int64),
            "phrase": pa.array([data[start:end] for start, end in spans], pa.binary()),
            **{name: positions[name] for name in _POSITION_COLUMNS},
            "start": block_offsets.astype(np.int32),
        }
    )


def _extract_shared_phrases(length: int, block: pa.Table, shared: pa.Table) -> pa.Table:
    texts = Texts.of(block["text"])
    anchors, starts, substring_counts = _flatten_columns(
        shared, "anchor", "start", "strings"
    )
    block_with_offsets = block.append_column("start", [texts.bounds[:-1]])
    return _build_phrase_table(
        block_with_offsets, texts, anchors, starts, substring_counts + length - 1
    )


def _resplit_phrases(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["phrase"])
        anchors, starts, substring_counts = _split_into_phrases(texts, length, width)
        subphrases = _build_phrase_table(
            pa.table(batch), texts, anchors, starts, substring_counts + length - 1
        )
        yield from subphrases.to_batches()


def _deduplicate_phrases(phrases: DataFrame) -> DataFrame:
    """Keep the first occurrence of each phrase. Hot keys are aggregated before the shuffle."""
    first_occurrences = phrases.groupBy("anchor", "phrase").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place")
    )
    return stored(first_occurrences.select("anchor", "phrase", "place.*"))


def _find_first_occurrences(length: int, shard: pa.Table) -> pa.Table:
    """Return the runs of substrings in a shard with no earlier occurrence, grouped by block."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    texts = Texts.of(shard["phrase"])
    index = RunLengthIndex(texts)
    match_positions = np.arange(index.size)
    for positions, sources, lengths in index.matching_statistics():
        is_full_match = lengths >= length
        match_positions[positions[is_full_match]] = sources[is_full_match]

    substring_starts = arrays.concat_ranges(
        index.text_starts, np.diff(texts.bounds) - length + 1
    )
    groups = arrays.find_roots(
        np.searchsorted(substring_starts, match_positions[substring_starts])
    )
    is_original = np.zeros(index.size, bool)
    is_original[substring_starts[np.unique(groups, return_index=True)[1]]] = True
    starts, ends = arrays.runs(is_original, index.text_starts)
    phrase_indices = np.searchsorted(index.text_starts, starts, "right") - 1
    block_offsets = (
        shard["start"].to_numpy()[phrase_indices]
        + starts
        - index.text_starts[phrase_indices]
    )
    first_occurrences = pa.table(
        {
            "block": shard["block"].take(phrase_indices),
            "start": block_offsets.astype(np.int32),
            "strings": (ends - starts).astype(np.int8),
        }
    )
    by_block = first_occurrences.group_by("block", use_threads=False)
    aggregated = by_block.aggregate([("start", "list"), ("strings", "list")])
    return aggregated.rename_columns(first_occurrences.column_names)


def _remove_duplicate_spans(
    length: int, whole_characters: bool, block: pa.Table, notes: pa.Table
) -> dict:
    texts = Texts.of(block["text"])
    size = len(texts.data)

    def build_start_mask(rows: pa.Table) -> np.ndarray:
        starts, substring_counts = _flatten_columns(rows, "start", "strings")
        return arrays.spans_to_mask(starts, starts + substring_counts, size)

    is_duplicate = build_start_mask(notes) & ~build_start_mask(
        notes.filter(notes["is_original"])
    )
    starts, ends = arrays.runs(is_duplicate, texts.bounds)
    ends += length - 1
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts - is_continuation_byte[starts],
                ends + is_continuation_byte[ends],
            )
    starts, ends = arrays.runs(arrays.spans_to_mask(starts, ends, size), texts.bounds)
    return {
        "removed": arrays.group_spans_by_text(starts, ends, texts.bounds),
        "kept": texts.without(starts, ends).to_arrow(),
    }
