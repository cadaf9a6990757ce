"""Parallel reader for CSV files that are too large for one task and may contain multiline values.

A task that starts in the middle of a file cannot know whether it is inside a quoted value, so
each byte range is first scanned under both assumptions. Chaining the results from the start of the
file gives the actual record boundaries and row numbers. A second pass reads between the boundaries.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from mainstreet import storage
from mainstreet.functions.delimited import CLOSED_RECORD, RECORD
from mainstreet.runtime import get_shuffle_partitions

_RECORD = re.compile(RECORD.encode())
_CLOSED_RECORD = re.compile(CLOSED_RECORD.encode())

# Summary of the records that start in a byte range: the first record's offset, the record count,
# and whether the range ends inside quotes.
_SCAN_RESULT_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "is_open": pa.bool_()}
)


def read_in_pieces(files: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    """Split each of ``files``, described by ``file_name`` and ``size_bytes``, into CSV pieces.

    Each piece's ``content`` starts with the file's header, and ``first_row`` is the position of
    its first data record in the file. Other columns are passed through.
    """
    folder = storage.qualify_path(files.sparkSession, folder)
    num_partitions = get_shuffle_partitions(files.sparkSession)
    passthrough_columns = [*files.columns, "first_row"]

    @arrow_udf(from_arrow_type(pa.list_(_SCAN_RESULT_TYPE)))
    def scan_ranges(file_names: pa.Array, offsets: pa.Array) -> pa.Array:
        ranges = zip(file_names.to_pylist(), offsets.to_pylist(), strict=True)
        scan_results = [
            _scan_byte_range(f"{folder}/{name}", offset, offset + piece_bytes)
            for name, offset in ranges
        ]
        return pa.array(scan_results, pa.list_(_SCAN_RESULT_TYPE))

    def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, piece in enumerate(batch.to_pylist()):
                content = _read_piece(
                    f"{folder}/{piece['file_name']}", piece["start"], piece["end"]
                )
                piece_metadata = batch.slice(row_index, 1).select(passthrough_columns)
                yield piece_metadata.append_column("content", pa.array([content]))

    ranges_df = (
        files.withColumn(
            "at", explode(sequence(lit(0), "size_bytes", lit(piece_bytes)))
        )
        .repartition(num_partitions, "file_name", "at")
        .withColumn("outcomes", scan_ranges("file_name", "at"))
    )
    pieces_df = _resolve_pieces(ranges_df).repartition(
        num_partitions, "file_name", "at"
    )
    schema = pieces_df.select(*passthrough_columns).schema.add("content", "binary")
    return pieces_df.mapInArrow(read_pieces, schema).withColumn(
        "content", col("content").cast("string")
    )


def _resolve_pieces(ranges_df: DataFrame) -> DataFrame:
    """Select the correct scan result for each range. The windows hold one small row per range."""
    file_window = Window.partitionBy("file_name").orderBy("at")
    # A range either forces the quote state (to open or closed, regardless of its initial state),
    # preserves it, or flips it. The state therefore follows from the last range that forced it and
    # the number of flips since.
    open_from_outside, open_from_inside = (
        col("outcomes")[start_state]["is_open"] for start_state in (0, 1)
    )
    is_flipped = (
        count_if(open_from_outside & ~open_from_inside).over(file_window) % 2 == 1
    )
    base_state = when(
        open_from_outside == open_from_inside, open_from_outside != col("is_flipped")
    )
    ends_open = coalesce(last(base_state, True).over(file_window), lit(False)) != col(
        "is_flipped"
    )
    starts_open = lag("ends_open", default=False).over(file_window)
    return (
        ranges_df.withColumn("is_flipped", is_flipped)
        .withColumn("ends_open", ends_open)
        .withColumn("outcome", col("outcomes")[starts_open.cast("int")])
        .select("*", "outcome.*")
        .where(col("records") > 0)
        .withColumns(
            {
                "end": coalesce(lead("start").over(file_window), "size_bytes"),
                "first_row": greatest(
                    F.sum("records").over(file_window) - col("records") - 1, lit(0)
                ),
            }
        )
    )


def _scan_byte_range(uri: str, start: int, end: int) -> list[tuple]:
    """Scan the lines that start in a byte range, assuming an unquoted and then a quoted start."""
    with BufferedReader(storage.open_file(uri)) as file:
        if start > 0:
            file.seek(start - 1)
            file.readline(end - start + 1)
        elif file.read(len(BOM_UTF8)) != BOM_UTF8:
            file.seek(0)
        start = file.tell()
        data = file.read(end - start - 1) + file.readline() if start < end else b""
    return [_scan(data, start), _scan(b'"' + data, start - 1, skip=1)]


def _scan(data: bytes, offset: int, skip: int = 0) -> tuple:
    matches = [
        match for match in _RECORD.finditer(data) if match[1] not in (b"", b"\r")
    ]
    is_open = bool(matches) and not _CLOSED_RECORD.fullmatch(matches[-1][1])
    records_in_range = matches[skip:]
    return (
        offset + records_in_range[0].start() if records_in_range else None,
        len(records_in_range),
        is_open,
    )


def _read_piece(uri: str, start: int, end: int) -> bytes:
    """Return the file's header followed by the data records between two byte offsets."""
    with BufferedReader(storage.open_file(uri)) as file:
        header = b""
        for line in file:
            header += line
            _, record_count, is_open = _scan(header.removeprefix(BOM_UTF8), 0)
            if record_count and not is_open:
                break
        file.seek(max(start, len(header)))
        return header + file.read(end - file.tell())
