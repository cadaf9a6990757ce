"""Batch feature extraction for the quality model: text statistics and hashed features."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from mainstreet.llm import arrays
from mainstreet.llm.arrays import Texts

WORD_SLOTS, SHAPE_SLOTS = 1 << 12, 1 << 12
FEATURE_COUNT = WORD_SLOTS + SHAPE_SLOTS

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
the of and to a in is that it was for with as on be by at this are from
der die das und den von zu mit sich des auf ist nicht ein eine im dem
de la le et les un une du en que est dans qui pour pas au
el y los del se las por con no una su para al
""".split()

_LOWER, _UPPER, _DIGIT, _PAUSE, _STOP, _SYMBOL = (1 << bit for bit in range(6))


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80 or char.islower():
        return _LOWER
    if char.isalnum():
        return _DIGIT if char.isdigit() else _UPPER
    if char in ".!?":
        return _STOP
    if char in ",;:'\"()-":
        return _PAUSE
    return 0 if char in " \t\n\x0b\x0c\r" else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words."""

    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        starts, ends = arrays.runs(texts.word_bytes(), texts.bounds)
        classes = _BYTE_CLASSES.take(texts.data)
        self.counts = np.diff(np.searchsorted(starts, texts.bounds))
        self._owners = np.repeat(np.arange(len(column)), self.counts)
        self._hashes = arrays.hash_spans(texts.data, starts, ends)
        self._lengths = ends - starts
        self._holds = np.bitwise_or.reduceat(classes, starts)
        self._first = classes[starts]
        self._last = classes[ends - 1]
        self._stutters = (self._lengths > 1) & (self._last >= _PAUSE)
        self._stutters &= texts.data[ends - 1] == texts.data[ends - 2]

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count, mean word length, lexical diversity and word ratios."""
        stop_words = Texts.of(pa.array(_STOP_WORDS))
        stop_word_hashes = arrays.hash_spans(
            stop_words.data, stop_words.bounds[:-1], stop_words.bounds[1:]
        )
        letter_classes = self._holds & (_LOWER | _UPPER)
        word_features = {
            "word_length": self._lengths,
            "plain": self._holds == _LOWER,
            "with_symbol": self._holds & _SYMBOL > 0,
            "without_letter": letter_classes == 0,
            "capitals": letter_classes == _UPPER,
            "punctuated": self._last >= _PAUSE,
            "doubled_sign": self._stutters,
            "sentence_end": self._last == _STOP,
            "stop_word": _isin_sorted(self._hashes, np.sort(stop_word_hashes)),
            "echo": self._echoes,
            "second_echo": self._echoes & np.roll(self._echoes, 1),
            "same_length": ~arrays.is_group_start(self._owners, self._lengths),
            "repeated_trigram": self._repeats,
        }
        divisor = np.maximum(self.counts, 1)
        feature_means = {
            name: np.bincount(self._owners, values, len(divisor)) / divisor
            for name, values in word_features.items()
        }
        distinct_counts, max_counts = self._word_counts()
        # Unlike the raw type-token ratio, the log ratio barely decreases with text length.
        lexical_diversity = np.log1p(distinct_counts) / np.log1p(divisor)
        return feature_means | {
            "words": self.counts,
            "top_word": max_counts / divisor,
            "variety": lexical_diversity,
        }

    def hashed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO arrays: text index, feature index and sqrt of relative frequency.

        Each word contributes a token feature and a word shape feature, which includes repetition.
        """
        shape_parts = (
            self._holds,
            self._first,
            self._last,
            self._stutters,
            self._echoes,
            self._repeats,
        )
        shapes = np.zeros(len(self._hashes), np.uint64)
        for part in shape_parts:
            shapes = shapes << np.uint64(8) | part
        feature_indices = [
            self._hashes % WORD_SLOTS,
            WORD_SLOTS + arrays.mix64(shapes) % SHAPE_SLOTS,
        ]
        flat_indices = self._owners * FEATURE_COUNT + np.array(
            feature_indices, np.int64
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, feature_indices = np.divmod(flat_indices, FEATURE_COUNT)
        return (
            text_indices,
            feature_indices,
            np.sqrt(counts / self.counts[text_indices]),
        )

    @cached_property
    def _in_text(self) -> np.ndarray:
        return arrays.combine_hashes(self._owners.astype(np.uint64), self._hashes)

    @cached_property
    def _echoes(self) -> np.ndarray:
        """Mask of words that repeat either of the two preceding words."""
        is_repeated = np.zeros(len(self._in_text), bool)
        for lag in (1, 2):
            is_repeated[lag:] |= self._in_text[lag:] == self._in_text[:-lag]
        return is_repeated

    @cached_property
    def _repeats(self) -> np.ndarray:
        """Mask of words that start a trigram occurring more than once in the same text."""
        trigrams = arrays.extend_window_hashes(self._in_text, 1, 3)
        order = np.argsort(trigrams)
        duplicate_indices = np.flatnonzero(~arrays.is_group_start(trigrams[order]))
        is_repeated = np.zeros(len(self._in_text), bool)
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices - 1]
        ] = True
        return is_repeated

    def _word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct word count and the count of its most frequent word."""
        keys = self._owners << 40 | (self._hashes >> np.uint64(24)).astype(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        max_counts = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_counts, keys >> 40, counts)
        return np.bincount(keys >> 40, minlength=len(max_counts)), max_counts


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
