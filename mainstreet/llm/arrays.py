"""Vectorised helpers for the numpy code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Texts(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The bytes of a text or binary column. A null has none."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        data = np.frombuffer(values or b"", np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each position lies."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def word_bytes(self) -> np.ndarray:
        """Which bytes are not ASCII white space."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """What is left after cutting out sorted, disjoint spans that each lie in one text."""
        lost = lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        return Texts(
            self.data[~spans_to_mask(starts, ends, len(self.data))], self.bounds - lost
        )


def iter_slices(
    columns: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Text or binary columns again, in runs of whole values of about ``size`` bytes."""
    for column in columns:
        before = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[
            :-1
        ]
        cuts = np.append(np.flatnonzero(is_group_start(before // size)), len(column))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield column[start:end]
    # Workers are reused, and would otherwise hold on to the memory of their largest batch.
    column = None
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_into_chunks(
    lengths: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut lengths into parts of at most ``most``: each part's owner, start in it and length."""
    parts = -(-lengths // most)
    owners = np.repeat(np.arange(len(lengths)), parts)
    starts = concat_ranges(0, parts) * most
    return owners, starts, np.minimum(lengths[owners] - starts, most)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before. The first does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any span. Spans may overlap and come in any order."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked positions that cross no bound."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[bounds] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def find_roots(parents: np.ndarray) -> np.ndarray:
    """The root of every node of a forest, in which a root is its own parent."""
    while not np.array_equal(above := parents[parents], parents):
        parents = above
    return parents


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Sorted spans as one list of ``start`` and ``end`` per text, counted from its beginning."""
    firsts = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(firsts))
    return to_list_array(
        to_struct_array(start=starts - origins, end=ends - origins), firsts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def extend_window_hashes(hashes: np.ndarray, width: int, wanted: int) -> np.ndarray:
    """From the hashes of all windows of ``width`` positions, those of all ``wanted`` wide."""
    while width < wanted:
        step = min(width, wanted - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, none of which may be empty."""
    owners, steps, lengths = split_into_chunks(ends - starts, 8)
    parts = sliding_uint64(data)[starts[owners] + steps] << (64 - 8 * lengths).astype(
        np.uint64
    )
    parts = combine_hashes((steps + lengths).astype(np.uint64), parts)
    return np.add.reduceat(parts, np.flatnonzero(steps == 0))
