"""Parse CSV text into records and cells using built-in expressions.

Spark's CSV source applies one schema by position to every file and does not number records.
City files each have their own header and their rows are identified by position, so they are
parsed here instead. Quotes are escaped by doubling, backslashes are literal, and a quote opens a
quoted value only at the start of a cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from mainstreet.functions.text import replace_literal

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'

# RECORD matches a record (group 1) and its line ending. CLOSED_RECORD rejects unclosed quotes.
RECORD = rf"({_CELL}(?:,{_CELL})*+)\n?"
CLOSED_RECORD = rf"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+"


def strip_bom(text: Column | str) -> Column:
    return regexp_replace(text, "\\A\ufeff", "")


def records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line endings and empty lines."""
    lines = regexp_extract_all(text, lit(RECORD), 1)
    return array_remove(transform(lines, without_carriage_return), "")


def without_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_csv_record(record: Column | str) -> Column:
    """Parse a CSV record into an array of unquoted values."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return transform(raw_cells, _unquote)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)"({_QUOTED_TEXT})"?(.*)'
    content = replace_literal(regexp_extract(cell, pattern, 1), '""', '"')
    suffix = regexp_extract(cell, pattern, 2)
    return when(cell.startswith('"'), concat(content, suffix)).otherwise(cell)


def format_csv_record(values: Column | str) -> Column:
    """Format a newline-terminated CSV record with minimal quoting. Nulls become empty cells."""

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace_literal(value, '"', '""'), lit('"'))
        return when(value.rlike('[",\r\n]'), quoted).otherwise(value)

    return concat(array_join(transform(values, quote_if_needed), ",", ""), lit("\n"))


def has_unclosed_quote(record: Column) -> Column:
    return ~record.rlike(rf"\A{CLOSED_RECORD}\z")


def get_value_by_header(
    headers: Column | str, values: Column | str, header: Column | str
) -> Column:
    """Return the value for the first occurrence of ``header``; null if either is missing."""
    return get(values, (array_position(headers, header) - 1).cast("int"))
