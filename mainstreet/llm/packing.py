"""Pack tokenized documents into sequences of near-equal length using multiway Karmarkar-Karp."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from mainstreet.llm import arrays
from mainstreet.llm.arrays import Texts
from mainstreet.llm.blocks import BLOCK_BYTES, assign_blocks
from mainstreet.llm.frames import text_or_empty
from mainstreet.llm.vocabulary import ID_TYPE, read_vocabulary
from mainstreet.llm.word_tokens import WordTokenizer

TOKENIZER_FILE = "word_bpe_49k.json"

# Each task caches the words it has tokenized, so larger tasks are more efficient.
_BLOCKS_PER_TASK = 12
_BYTES_PER_CALL = 2 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def pack(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = 1,
    max_padding: float = 0.01,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into sequences.

    Each sequence holds at most ``capacity`` tokens. ``end_id`` is appended to every document, so
    null or empty text has one token. Every row is packed, including duplicates and rows with a null
    id; other columns are ignored. Documents are randomly assigned to blocks to mix sources, and
    each block is packed independently (see ``plan_packing``). The output is deterministic.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    df = documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    df, n_blocks, _ = assign_blocks(df, lambda size: size // block_bytes + 1)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_blocks // _BLOCKS_PER_TASK, min(n_blocks, parallelism))
    packer = _Packer(read_vocabulary(tokenizer_file), capacity, end_id, max_padding)
    by_block = df.repartitionById(n_partitions, "block").groupBy("block")
    return by_block.applyInArrow(lambda block: packer.pack(block), _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Combine pieces from ``pack`` into ``sequence_id``, padded ``ids`` and ``piece_lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    tokens = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        tokens, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("piece_lengths")
    )


def plan_packing(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece boundaries in the concatenated documents and each piece's context window.

    Initially, only documents longer than a window are split, into full windows and a remainder. If
    the remainders use more windows than their tokens require and the padding ratio exceeds
    ``max_padding``, tails of increasing size are split off the longest ones. These smaller pieces
    let Karmarkar-Karp balance the windows more evenly.
    """
    bounds = arrays.lengths_to_offsets(
        arrays.split_into_chunks(doc_tokens, capacity)[2]
    )
    while True:
        sizes = np.diff(bounds)
        partial = np.flatnonzero(sizes < capacity)
        full = np.flatnonzero(sizes == capacity)
        windows = np.empty(len(sizes), np.int64)
        windows[full] = np.arange(len(full))
        windows[partial] = len(full) + fit(sizes[partial], capacity)
        n_windows = windows.max() + 1
        padding = n_windows * capacity - bounds[-1]
        if padding < capacity or padding <= max_padding * n_windows * capacity:
            return bounds, windows
        n_shared_windows = n_windows - len(full)
        longest = partial[np.argsort(-sizes[partial], kind="stable")[:n_shared_windows]]
        tails = np.linspace(1, 2 * padding / n_shared_windows, n_shared_windows).astype(
            np.int64
        )
        bounds = np.union1d(
            bounds, bounds[longest + 1] - np.clip(tails, 1, sizes[longest] // 2)
        )


def fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a window, adding windows until none exceeds ``capacity``."""
    n_windows = -(-sizes.sum() // capacity)
    while n_windows < len(sizes):
        windows = karmarkar_karp(sizes, n_windows)
        max_load = int(np.bincount(windows, sizes).max())
        if max_load <= capacity:
            return windows
        n_windows = max(n_windows + 1, n_windows * max_load // capacity)
    return np.arange(len(sizes))


def karmarkar_karp(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Balance items of positive size across ``n_windows`` windows and return each item's window.

    Uses the largest differencing method (Karmarkar and Karp, 1982). Each item starts as a partition
    with one non-empty window. The two partitions with the largest spread of window sums are merged,
    pairing the largest sums with the smallest, until one partition remains. A partition stores only
    its non-empty windows, in ascending order, as a sum and a union-find root for each.
    """
    indices = np.arange(len(sizes))
    parents = indices.copy()
    heap = [
        (-int(sizes[i]), i, sizes[i : i + 1], indices[i : i + 1])
        for i in range(len(sizes))
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, sums, roots = heapq.heappop(heap)
        _, _, other_sums, other_roots = heapq.heappop(heap)
        # Each side's fullest windows pair with empty ones. The rest are paired in reverse order.
        n_merged = max(len(sums) + len(other_sums) - n_windows, 0)
        parents[other_roots[:n_merged]] = roots[:n_merged][::-1]
        sums = np.concatenate([sums, other_sums[n_merged:]])
        sums[:n_merged] += other_sums[:n_merged][::-1]
        order = sums.argsort(kind="stable")
        sums = sums[order]
        roots = np.concatenate([roots, other_roots[n_merged:]])[order]
        min_load = sums[0] if len(sums) == n_windows else 0
        heapq.heappush(heap, (int(min_load - sums[-1]), tiebreaker, sums, roots))
    return np.unique(arrays.find_roots(parents), return_inverse=True)[1]


@dataclass
class _Packer:
    """Tokenizes and packs the blocks of one task."""

    tokenizer_definition: bytes
    capacity: int
    end_id: int
    max_padding: float

    def pack(self, block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        documents = self._tokenized(block["text"])
        doc_tokens = np.diff(documents.bounds)
        bounds, windows = plan_packing(doc_tokens, self.capacity, self.max_padding)
        doc_indices = documents.owners(bounds[:-1])
        sizes = np.diff(bounds)
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": bounds[:-1] - documents.bounds[doc_indices],
                "length": sizes,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (block["block"][0].as_py() << 32) + windows,
                "offset": _compute_window_offsets(sizes, windows),
                "ids": Texts(
                    documents.data.view(np.uint8), bounds * ID_TYPE.itemsize
                ).to_arrow(),
            }
        )

    @cached_property
    def _tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self.tokenizer_definition)

    def _tokenized(self, texts: pa.ChunkedArray) -> Texts:
        """Return each text's token ids with ``end_id`` appended."""
        chunks = map(
            self._tokenizer.encode, arrays.iter_slices(texts.chunks, _BYTES_PER_CALL)
        )
        encoded = Texts.of(pa.chunked_array(chunks))
        bounds = encoded.bounds // ID_TYPE.itemsize
        ids = np.insert(encoded.data.view(ID_TYPE), bounds[1:], self.end_id)
        return Texts(ids, bounds + np.arange(len(bounds)))


def _compute_window_offsets(sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each piece's start offset within its window."""
    order = np.argsort(windows, kind="stable")
    starts = arrays.lengths_to_offsets(sizes[order])[:-1]
    offsets = np.empty_like(sizes)
    offsets[order] = (
        starts - starts[arrays.is_group_start(windows[order])][windows[order]]
    )
    return offsets
