"""Byte-level BPE tokenization using tiktoken and a local rank file. Encoding needs no shuffle."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from mainstreet.llm.arrays import iter_slices
from mainstreet.llm.frames import text_or_empty
from mainstreet.llm.vocabulary import ID_TYPE, read_vocabulary
from mainstreet.runtime import repartition_small_input

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for these vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# No match crosses from non-whitespace into whitespace, so it is safe to split the text there.
_CHUNK_BOUNDARY = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_WHITESPACE_RUN = regex.compile(r"\p{White_Space}*")


def encode(
    documents: DataFrame, rank_file: str = RANK_FILE, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (packed little-endian 32-bit integers) and ``n_tokens``.

    Special tokens are encoded as ordinary text. Null or empty text produces no ids. Long text is
    encoded in chunks of about ``chunk_chars`` characters, which does not affect the result.
    """
    ranks = read_vocabulary(rank_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks, chunk_chars)
        for texts in iter_slices(batches):
            yield pa.array(map(codec.encode, texts.to_pylist()), pa.binary())

    df = repartition_small_input(documents).withColumn(
        "ids", arrow_udf(encode_batches, "binary")(text_or_empty())
    )
    return df.withColumn("n_tokens", (length("ids") / ID_TYPE.itemsize).cast("bigint"))


def decode(df: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column.

    The output is raw bytes because a partial token sequence may end mid-character. Null ids
    decode to empty bytes; truncated or out-of-vocabulary ids decode to null.
    """
    ranks = read_vocabulary(rank_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for ids in iter_slices(batches):
            yield pa.array(
                map(codec.decode, ids.fill_null(b"").to_pylist()), pa.binary()
            )

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")("ids"))


class Codec:
    """BPE encoder and decoder, instantiated once per task."""

    def __init__(self, rank_lines: bytes, chunk_chars: int = CHUNK_CHARS):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> bytes:
        return b"".join(
            np.array(self._encoding(pattern).encode_ordinary(chunk), ID_TYPE).tobytes()
            for chunk, pattern in self._chunks(text)
        )

    def decode(self, ids: bytes) -> bytes | None:
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(
                np.frombuffer(ids, ID_TYPE).tolist()
            )
        except (KeyError, ValueError):
            return None

    def _chunks(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (chunk, split pattern) pairs that encode to the same tokens as the full text."""
        start = 0
        while start < len(text):
            # tiktoken's regex engine overflows on very long whitespace runs. Such a run is a
            # single match (minus its last character if text follows), so pass it through unsplit.
            whitespace_end = _WHITESPACE_RUN.match(text, start).end()
            if whitespace_end - start > self._chunk_chars:
                end = whitespace_end - (whitespace_end < len(text))
                pattern = "(?s).+"
            else:
                end = self._next_cut(text, start)
                pattern = SPLIT_PATTERN
            yield text[start:end], pattern
            start = end

    def _next_cut(self, text: str, start: int) -> int:
        """Return the end offset of the last word that starts within the chunk size limit."""
        limit = start + self._chunk_chars
        if limit >= len(text):
            return len(text)
        while (
            limit > start + 1
            and _WHITESPACE_RUN.match(text, limit - 1, limit).end() == limit
        ):
            limit -= 1
        boundary = _CHUNK_BOUNDARY.search(text, limit)
        return boundary.start() if boundary else len(text)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]
