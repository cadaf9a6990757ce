"""Read and write the per-city CSV files produced by a harvest and consumed by the cleaning jobs.

Two layouts are supported for reading: flat files named ``<city>_<state>.csv``, and the partition
folders ``state=<state>/search_city=<city>/`` created by ``write_city_files``, where a large city
spans several files.
"""

import csv
import io
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_csv,
    transform,
    try_url_decode,
    when,
)

from mainstreet.fields import FIELDS, HEADERS, NULL_TOKENS
from mainstreet.functions import delimited
from mainstreet.functions.text import null_if_empty, replace_literal
from mainstreet.operators.ragged import map_to_columns
from mainstreet.runtime import materialize, task_count
from mainstreet.sources.csv_pieces import read_in_pieces
from mainstreet.sources.files import read_files, watch_files, write_parts
from mainstreet.storage import EMPTY_PARTITION

# The file for a city with no rows contains only a line terminator.
MAX_EMPTY_BYTES = 2

HEADER_POS = -1
PIECE_BYTES = 32 << 20
ROWS_PER_FILE = 50_000

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_file_name(file_name: Column) -> Column:
    """The ``search_city`` and ``state`` of a name like ``los_angeles_ca.csv``, else null."""
    pattern = r"\A([^/]*)_([^/_]+)\.csv\z"
    city, state = (regexp_extract(file_name, pattern, group) for group in (1, 2))
    return when(file_name.rlike(pattern), _city_struct(city, state))


def _parse_partition_path(file_path: Column) -> Column:
    value_pattern = f"(?:{EMPTY_PARTITION}|([^/]*))"
    pattern = rf"\Astate={value_pattern}/search_city={value_pattern}/[^/]*\z"
    state, city = (
        try_url_decode(
            replace_literal(regexp_extract(file_path, pattern, group), "+", "%2B")
        )
        for group in (1, 2)
    )
    return when(file_path.rlike(pattern), _city_struct(city, state))


def _city_struct(search_city: Column, state: Column) -> Column:
    return struct(search_city.alias("search_city"), state.alias("state"))


def read_city_records(
    spark: SparkSession, folder: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Read all records from the non-empty city files in ``folder``, using each file's own header.

    Columns: ``file_name``, ``row_pos``, ``state``, ``search_city``, the arrays ``headers`` and
    ``cells``, and ``problem``, which is null unless the record is malformed. Each file's header
    is also returned as a row, at ``HEADER_POS``.
    """
    return to_records(
        _select_city_files(read_files(spark, folder, name_patterns(states)), states),
        folder,
    )


def watch_city_files(
    spark: SparkSession, folder: str, states: Sequence[str], copies: str
) -> DataFrame:
    """Stream city files with ``watch_files``. Each micro-batch can be passed to ``to_records``."""
    files = _select_city_files(
        watch_files(spark, folder, name_patterns(states), copies), states
    )
    large_files = files.filter(~_fits_one_task()).drop("content")
    return files.filter(_fits_one_task()).unionByName(
        large_files, allowMissingColumns=True
    )


def name_patterns(states: Sequence[str] | None) -> list[str]:
    return (
        ["*.csv"]
        if states is None
        else ["part-*.csv", *(f"*_{code}.csv" for code in states)]
    )


def _select_city_files(files: DataFrame, states: Sequence[str] | None) -> DataFrame:
    path = col("file_path")
    city = when(path.contains("/"), _parse_partition_path(path)).otherwise(
        parse_file_name(path)
    )
    is_selected = city.isNotNull() if states is None else city["state"].isin(*states)
    return files.filter((col("size_bytes") > MAX_EMPTY_BYTES) & is_selected).select(
        path.alias("file_name"),
        city["state"].alias("state"),
        city["search_city"].alias("search_city"),
        "size_bytes",
        lit(0).cast("bigint").alias("first_row"),
        col("content").cast("string"),
    )


def _fits_one_task() -> Column:
    return col("size_bytes") <= PIECE_BYTES


def to_records(files: DataFrame, folder: str) -> DataFrame:
    """Split city file contents into records. Large files are read in parallel pieces."""
    contents_df = files.filter(_fits_one_task())
    large_files = files.filter(~_fits_one_task())
    if large_files.count() > 0:
        pieces_df = read_in_pieces(
            large_files.drop("first_row", "content"), folder, PIECE_BYTES
        )
        contents_df = contents_df.unionByName(pieces_df)
    return split_records(contents_df.drop("size_bytes"))


def split_records(files: DataFrame) -> DataFrame:
    """Parse the CSV text in ``content`` into one row per record, numbered from ``first_row``."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    lines = delimited.records(delimited.strip_bom("content"))
    records = (
        files.select(*passthrough_columns, lines.alias("lines"))
        .select(
            *passthrough_columns,
            "lines",
            delimited.parse_csv_record(get("lines", 0)).alias("headers"),
        )
        .select(
            *passthrough_columns,
            "headers",
            posexplode_outer("lines").alias("line", "record"),
        )
        .withColumn("cells", delimited.parse_csv_record("record"))
    )
    parse_error = when(
        delimited.has_unclosed_quote(col("record")), "unclosed_quote"
    ).when(size("cells") > size("headers"), "too_many_fields")
    line_index = col("line")
    row_pos = when(line_index > 0, col("first_row") + line_index - 1).otherwise(
        HEADER_POS
    )
    return records.select(
        *passthrough_columns,
        row_pos.alias("row_pos"),
        "headers",
        "cells",
        parse_error.alias("problem"),
    ).drop("first_row")


def get_cell(header: Column | str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return a record's value for ``header``, or null if it is missing or a null token."""
    value = delimited.get_value_by_header("headers", "cells", header)
    return when(~value.isin(*null_tokens), value)


def nullify_tokens(names: Sequence[str]) -> list[Column]:
    """Replace null tokens with null in the named columns, as a city file round trip would."""
    return [
        when(~col(name).isin(*NULL_TOKENS), col(name)).alias(name) for name in names
    ]


def to_listings(
    records: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    **extra_columns: Column,
) -> DataFrame:
    """Return well-formed records with the eight fields mapped by header, plus ``extra_columns``."""
    columns = {
        name: get_cell(header, null_tokens) for name, header in HEADERS.items()
    } | extra_columns
    return records.filter(
        (col("row_pos") > HEADER_POS) & col("problem").isNull()
    ).select(
        "file_name",
        "row_pos",
        "state",
        "search_city",
        *(column.alias(name) for name, column in columns.items()),
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records that ``to_listings`` rejects, with the reason."""
    return records.filter(col("problem").isNotNull()).select(
        "file_name", "row_pos", "state", col("problem").alias("reason"), "cells"
    )


def to_full_width_listings(
    records: DataFrame, drop: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extend ``to_listings`` with ``columns`` and ``values`` arrays for all retained columns.

    Each state retains the union of its files' columns, in order of first appearance, except those
    listed for that state in ``drop``.
    """
    dropped_by_state = from_json(
        lit(json.dumps(dict(drop))), "map<string, array<string>>"
    )
    dropped_headers = coalesce(dropped_by_state[col("state")], array())
    ordered_headers = sort_array(collect_list(struct("first", "header")))["header"]
    state_columns_df = materialize(
        records.filter(col("row_pos") == HEADER_POS)
        .select("state", "file_name", posexplode("headers").alias("place", "header"))
        .groupBy("state", "header")
        .agg(F.min(struct("file_name", "place")).alias("first"))
        .groupBy("state")
        .agg(array_except(ordered_headers, dropped_headers).alias("columns"))
    )
    values = transform("columns", lambda header: get_cell(header))
    return to_listings(
        records.join(state_columns_df, "state"), columns=col("columns"), values=values
    )


def format_extras() -> Column:
    """Format a full-width listing's non-standard fields as ``header=value|...``, or null."""
    extra_headers = sort_array(array_except("columns", lit(list(HEADERS.values()))))

    def format_entry(header: Column) -> Column:
        return concat(
            header, lit("="), delimited.get_value_by_header("columns", "values", header)
        )

    return null_if_empty(array_join(transform(extra_headers, format_entry), "|"))


def write_city_files(
    rows: DataFrame, folder: str, order: Sequence[str], *extra_columns: str
) -> None:
    """Write the eight fields and ``extra_columns``, overwriting only the cities in ``rows``."""
    write_csv(rows, folder, ["state", "search_city"], order, [*FIELDS, *extra_columns])


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Write ``columns`` as CSV with headers and doubled quotes, overwriting affected partitions.

    Rows are also range-partitioned by ``order``, so a large partition is written by multiple tasks
    and its file names follow the sort order. A map column named ``extras`` is expanded into
    additional columns.
    """
    output_columns = [
        col(name).alias(HEADERS.get(name, name)) for name in columns if name != "extras"
    ]
    if "extras" in columns:
        reserved_names = [*partition_by, *(HEADERS.get(name, name) for name in columns)]
        output_columns += map_to_columns(rows, "extras", reserved_names)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(
        rows.select(*output_columns).columns
    )
    line = concat(to_csv(struct(*output_columns), _CSV_OPTIONS), lit("\n")).cast(
        "binary"
    )
    lines_df = (
        rows.repartitionByRange(task_count(rows), *partition_by, *order)
        .sortWithinPartitions(*partition_by, *order)
        .select(
            *(col(name).cast("string") for name in partition_by), line.alias("line")
        )
    )
    write_parts(lines_df, folder, header.getvalue().encode(), ".csv", ROWS_PER_FILE)
