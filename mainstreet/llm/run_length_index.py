"""Run-length BWT index over one shard of texts (based on Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) of repetitive texts has few runs of equal bytes. The index
stores a few integers per run and per text, and retains neither the texts nor their suffix array.
"""

from collections.abc import Iterator

import numpy as np

from mainstreet.llm.arrays import Texts, lengths_to_offsets, is_group_start

# The alphabet is the end sentinel, the separator that follows each text, and the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunLengthIndex:
    """BWT index. Positions are offsets into the concatenated texts, with a separator after each."""

    def __init__(self, texts: Texts):
        symbols = np.insert(
            texts.data.astype(np.int16) + _FIRST_BYTE, texts.bounds[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.int16(_END))
        suffix_array = _SuffixArray(symbols)
        bwt = symbols[suffix_array.positions - 1]
        self.size = len(symbols)
        self.text_starts = texts.bounds[:-1] + np.arange(len(texts.bounds) - 1)
        self._text_lengths = np.diff(texts.bounds)

        # Store each run's first row and its LF mapping (the row of the previous text position).
        self._heads = np.flatnonzero(is_group_start(bwt))
        run_lengths = np.diff(self._heads, append=self.size)
        symbol_order = np.argsort(bwt[self._heads], kind="stable")
        self._targets = np.empty_like(self._heads)
        self._targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]

        # A match that breaks at a run head resumes from the suffix array sample at the end of the
        # previous run in symbol order. The overlap is the common prefix length at that position.
        end_samples = suffix_array.positions[self._heads + run_lengths - 1]
        self._samples = np.empty_like(self._heads)
        self._samples[symbol_order] = (
            np.roll(end_samples[symbol_order], 1) - 1
        ) % self.size
        self._overlaps = suffix_array.common_prefix(
            suffix_array.positions[self._targets], self._samples
        )

        # Each text is scanned from its separator, so store that row and its initial match.
        separators = self.text_starts + self._text_lengths
        rows = suffix_array.rows[separators].astype(np.int64)
        sources = suffix_array.positions[rows - 1]
        self._entries = rows, sources, suffix_array.common_prefix(separators, sources)

    @property
    def run_count(self) -> int:
        return len(self._heads)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan all texts backwards through the index in lockstep, one byte per step.

        Each step yields the current positions, the source position of each one's longest match
        among lexicographically smaller suffixes, and the match lengths, capped at the end of the
        text. Following the sources of long enough matches connects all occurrences of a string.
        """
        longest_first = np.argsort(-self._text_lengths)
        text_lengths = self._text_lengths[longest_first]
        ends = self.text_starts[longest_first] + text_lengths
        rows, sources, match_lengths = (
            values[longest_first] for values in self._entries
        )
        for step in range(1, text_lengths.max(initial=0) + 1):
            num_active = np.count_nonzero(text_lengths >= step)
            run_ids = np.searchsorted(self._heads, rows[:num_active], "right") - 1
            run_offsets = rows[:num_active] - self._heads[run_ids]
            sources = np.where(
                run_offsets > 0, sources[:num_active] - 1, self._samples[run_ids]
            )
            match_lengths = np.where(
                run_offsets > 0, match_lengths[:num_active] + 1, self._overlaps[run_ids]
            )
            rows = self._targets[run_ids] + run_offsets
            yield ends[:num_active] - step, sources, np.minimum(match_lengths, step)


class _SuffixArray:
    """A suffix array built by prefix doubling, re-sorting only the suffixes that are still tied."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self._keys = np.zeros(size, np.int64)
        for offset in range(_SYMBOLS_PER_KEY):
            self._keys <<= _SYMBOL_BITS
            self._keys[: max(size - offset, 0)] |= symbols[offset:]
        self.positions = np.arange(size)
        self.rows = np.zeros(size, np.int32)
        self._ranks: list[tuple[int, np.ndarray]] = []

        tied_rows = positions = np.arange(size)
        keys, prefix_length = self._keys, _SYMBOLS_PER_KEY
        while len(tied_rows):
            order = np.argsort(keys)
            positions = positions[order]
            is_new_key = is_group_start(keys[order])
            ranks = np.maximum.accumulate(tied_rows * is_new_key)
            self.positions[tied_rows], self.rows[positions] = positions, ranks
            self._ranks.append((prefix_length, self.rows.copy()))
            still_tied = np.flatnonzero(~(is_new_key & np.roll(is_new_key, -1)))
            tied_rows = tied_rows[still_tied]
            positions = positions[still_tied]
            keys = ranks[still_tied] * size + self.rows[positions + prefix_length]
            prefix_length *= 2

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        lcp = np.zeros(len(left), np.int64)
        key_matches = np.flatnonzero(self._keys[left] == self._keys[right])
        left_pos = left[key_matches]
        right_pos = right[key_matches]
        for prefix_length, ranks in reversed(self._ranks[:-1]):
            step = (ranks[left_pos] == ranks[right_pos]) * prefix_length
            left_pos = left_pos + step
            right_pos = right_pos + step
        lcp[key_matches] = left_pos - left[key_matches]
        differing_bits = self._keys[left + lcp] ^ self._keys[right + lcp]
        for num_symbols in range(1, _SYMBOLS_PER_KEY):
            lcp += differing_bits < 1 << (_SYMBOL_BITS * num_symbols)
        return lcp
