"""Conversions between Arrow record batches and Python tuples for ``mapInArrow`` functions."""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

_ROWS_PER_BATCH = 10_000
_BYTES_PER_SLICE = 1 << 18


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield small zero-copy slices, since a batch is several times larger as Python objects."""
    rows_per_slice = max(1, len(batch) * _BYTES_PER_SLICE // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for batch_slice in iter_slices(batch):
            yield from zip(*batch_slice.to_pydict().values(), strict=True)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)
