"""PII tagging with a conditional random field (CRF) over word-shape features."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mainstreet.llm import arrays
from mainstreet.llm.crf import Crf

Span = tuple[str, int, int]

# Context offsets relative to the current token, one entry per feature group: shapes, words, shape
# n-grams (by start position), and the most recent word in the line.
_FEATURE_OFFSETS = (range(-3, 4), range(-3, 3), (-4, -2, 0), (-1,))
_SHAPE_NGRAM_SIZE = 5
# Minimum number of adjacent ASCII letter and digit runs that are merged into one code token.
_RUNS_PER_CODE = 4
# Words and shape n-grams with fewer occurrences in the training data are out of vocabulary.
_MIN_COUNT = 12
# Long lines are decoded in chunks of about this many tokens, split between plain words. A line
# without plain words is decoded whole, because any other split could fall inside a PII value.
_STRETCH = 48

_BLANK, _BREAK, _SIGN, _DIGIT, _LOWER, _UPPER = range(6)
# Shape IDs: padding, each ASCII symbol, any other symbol, digits by length, letters by case and
# length, and codes. Each has two variants, for whether the token is adjacent to the previous one.
_OTHER_SIGN, _MOST_DIGITS = 128, 22
_LETTERS = _OTHER_SIGN + _MOST_DIGITS + 1
_CODE = _LETTERS + 12
_SHAPE_COUNT = 2 * (_CODE + 1)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BREAK if character in "\n\r" else _BLANK
    if "0" <= character <= "9":
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _SIGN


# Code points beyond the table are clipped to the last entry, so they are classified as symbols.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


class _Vocabulary(NamedTuple):
    """Sorted hashes of the known words (``words``) and shape n-grams (``runs``)."""

    words: np.ndarray
    runs: np.ndarray

    def sizes(self) -> tuple[int, ...]:
        return (
            _SHAPE_COUNT,
            len(self.words) + 1,
            len(self.runs) + 1,
            len(self.words) + 1,
        )


def _get_frequent_hashes(hashes: np.ndarray) -> np.ndarray:
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return unique_hashes[counts >= _MIN_COUNT]


def _lookup_vocabulary_ids(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based vocabulary index of each hash, or 0 if it is out of vocabulary."""
    return (
        pc.index_in(pa.array(hashes), pa.array(known_hashes)).fill_null(-1).to_numpy()
        + 1
    )


def _merge_code_tokens(
    starts: np.ndarray, ends: np.ndarray, is_mergeable: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge alphanumeric runs into code tokens. Return token starts, ends and an is-code mask."""
    can_merge_next = is_mergeable[1:] & is_mergeable[:-1] & (starts[1:] == ends[:-1])
    first_tokens, last_tokens = arrays.runs(can_merge_next, np.array([0]))
    is_code = last_tokens - first_tokens + 1 >= _RUNS_PER_CODE
    merges_next = arrays.spans_to_mask(
        first_tokens[is_code], last_tokens[is_code], len(starts)
    )
    is_token_start = ~np.roll(merges_next, 1)
    return starts[is_token_start], ends[~merges_next], merges_next[is_token_start]


class _Tokens:
    """A batch of texts tokenised into letter runs, digit runs, codes and single symbols."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = arrays.lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        classes = _CHAR_CLASSES.take(code_points, mode="clip")
        bounds = np.flatnonzero(
            arrays.is_group_start(np.minimum(classes, _LOWER)) | (classes == _SIGN)
        )
        token_indices = np.flatnonzero(classes[bounds] >= _SIGN)
        starts = bounds[token_indices]
        ends = bounds[token_indices + 1]
        is_mergeable = (classes[starts] > _SIGN) & (code_points[starts] < _OTHER_SIGN)
        starts, ends, is_code = _merge_code_tokens(starts, ends, is_mergeable)
        self.starts, self.ends = starts, ends
        line_starts = np.searchsorted(starts, np.flatnonzero(classes == _BREAK))
        self.lines = np.unique(np.append(line_starts, 0))

        first_class = classes[starts]
        lengths = ends - starts
        case = (first_class == _UPPER) + 2 * (classes[ends - 1] == _UPPER)
        symbol_ids = np.clip(code_points[starts], 1, _OTHER_SIGN)
        digit_counts = np.minimum(lengths, _MOST_DIGITS)
        shapes = np.select(
            [is_code, first_class == _SIGN, first_class == _DIGIT],
            [_CODE, symbol_ids, _OTHER_SIGN + digit_counts],
            _LETTERS + 3 * case + np.minimum(lengths, 3) - 1,
        )
        is_adjacent = starts == np.roll(ends, 1)
        self.is_plain = (first_class == _LOWER) & ~is_adjacent & ~is_code
        # One byte per letter, ignoring the case bit, is enough to distinguish context keywords.
        word_hashes = arrays.hash_spans(
            code_points.astype(np.uint8) | 0x20, starts, ends
        )

        # Pad between lines so that context features never cross a line boundary.
        padding = (
            np.repeat(np.arange(1, len(self.lines)), np.diff(self.lines))
            * _SHAPE_NGRAM_SIZE
        )
        self._places, size = (
            np.arange(len(padding)) + padding,
            len(padding) + len(self.lines) * _SHAPE_NGRAM_SIZE,
        )
        self._shapes = np.zeros(size, np.int32)
        self._words = np.zeros(size, np.uint64)
        self._shapes[self._places] = 2 * shapes + is_adjacent
        self._words[self._places] = word_hashes * ((first_class >= _LOWER) & ~is_code)
        self._runs = arrays.extend_window_hashes(
            self._shapes.astype(np.uint64), 1, _SHAPE_NGRAM_SIZE
        )

    def vocabulary(self) -> _Vocabulary:
        return _Vocabulary(
            _get_frequent_hashes(self._words), _get_frequent_hashes(self._runs)
        )

    def features(self, vocab: _Vocabulary) -> np.ndarray:
        word_ids = _lookup_vocabulary_ids(self._words, vocab.words)
        ngram_ids = _lookup_vocabulary_ids(self._runs, vocab.runs)
        is_word_or_padding = (self._words != 0) | (self._shapes == 0)
        last_word_ids = word_ids[
            np.maximum.accumulate(np.arange(len(word_ids)) * is_word_or_padding)
        ]
        feature_groups = (self._shapes, word_ids, ngram_ids, last_word_ids)
        rows = []
        base_id = 0
        for values, offsets, size in zip(
            feature_groups, _FEATURE_OFFSETS, vocab.sizes(), strict=True
        ):
            for offset in offsets:
                rows.append(values[self._places + offset] + base_id)
                base_id += size
        return np.stack(rows)

    def stretches(self) -> np.ndarray:
        """Return the bounds of the sequences to decode. Each line is split independently."""
        split_points = np.flatnonzero(self.is_plain[1:] & self.is_plain[:-1]) + 1
        line_ids = np.searchsorted(self.lines, split_points, "right") - 1
        chunk_ids = (split_points - self.lines[line_ids]) // _STRETCH
        return np.union1d(
            self.lines,
            split_points[arrays.is_group_start(line_ids, chunk_ids) & (chunk_ids > 0)],
        )


@dataclass(frozen=True)
class Tagger:
    """BIO tagger. Tag 0 is O; entity type ``i`` uses ``2i + 1`` for B and ``2i + 2`` for I."""

    kinds: tuple[str, ...]
    vocabulary: _Vocabulary
    field: Crf

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "Tagger":
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        tokens = _Tokens(texts)
        tags = np.zeros(len(tokens.starts), np.int64)
        for text_start, text_spans in zip(tokens.text_starts, spans, strict=False):
            for kind, start, end in text_spans:
                first, stop = np.searchsorted(
                    tokens.starts, [text_start + start, text_start + end]
                )
                tags[first:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
                )

        vocab = tokens.vocabulary()
        feature_count = np.dot(
            [len(offsets) for offsets in _FEATURE_OFFSETS], vocab.sizes()
        )
        prev_tag, tag = np.ogrid[: 2 * len(kinds) + 2, : 2 * len(kinds) + 1]
        allowed_transitions = (
            (tag == 0) | (tag % 2 == 1) | (prev_tag == tag) | (prev_tag == tag - 1)
        )
        features = tokens.features(vocab)
        bounds = tokens.stretches()
        return cls(
            kinds,
            vocab,
            Crf.fit(features, tags, bounds, feature_count, allowed_transitions),
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text, with offsets in code points."""
        tokens = _Tokens(texts)
        decoded = self.field.viterbi(
            tokens.features(self.vocabulary), tokens.stretches()
        )
        tags = np.append(decoded, 0)
        first_tokens = np.flatnonzero(tags % 2 == 1)
        span_bounds = np.flatnonzero((tags == 0) | (tags % 2 == 1))
        starts = tokens.starts[first_tokens]
        ends = tokens.ends[
            span_bounds[np.searchsorted(span_bounds, first_tokens, "right")] - 1
        ]
        text_indices = np.searchsorted(tokens.text_starts, starts, "right") - 1
        spans: list[list[Span]] = [[] for _ in texts]
        for text_index, tag, start, end in zip(
            text_indices, tags[first_tokens], starts, ends, strict=True
        ):
            text_start = tokens.text_starts[text_index]
            spans[text_index].append(
                (self.kinds[tag // 2], int(start - text_start), int(end - text_start))
            )
        return spans
