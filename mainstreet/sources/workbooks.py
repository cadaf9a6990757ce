"""Read keyword workbooks, and publish and read the highlighted state workbooks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from zipfile import LargeZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mainstreet import arrow, storage
from mainstreet.functions import urls
from mainstreet.functions.text import replace_literal
from mainstreet.operators.ragged import MAX_SHEET_COLUMNS
from mainstreet.runtime import materialize, task_count
from mainstreet.sources import xlsx
from mainstreet.sources.commits import Commit, CommitLog
from mainstreet.sources.files import stat_files, list_files, read_files, with_contents

# XLSX format limits: data rows per sheet (excluding the header) and characters per cell.
MAX_SHEET_ROWS = 1_048_575
MAX_CELL_LENGTH = 32_767

# Column name -> heading in a keyword workbook.
KEYWORD_HEADINGS = {
    "country": "Country",
    "state_name": "State",
    "city": "City",
    "industry": "Industry",
}

_SUFFIX = "_final"
_FILE_NAME_PATTERN = rf"(?s)(.*){_SUFFIX}_?([0-9]*)\.xlsx"
_FORBIDDEN_IN_XML = r"\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}"
# Matches cell text that needs no escaping, sanitizing, truncation or whitespace preservation.
_PLAIN_TEXT = (
    rf"\A(?! )[^{_FORBIDDEN_IN_XML}\t\r\n&<>_]{{0,{MAX_CELL_LENGTH}}}+(?<! )\z"
)


def parse_sheet_rows(files: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Parse the data rows of each file's first sheet, with one column per entry in ``headings``.

    The result also has ``file_name``, ``row_pos`` (0 for the row under the header),
    ``yellow_cells`` and ``error``. If a file fails to parse, its last row holds the error.
    """
    # Spark packs the largest files into the same scan task. Parsing a file costs far more than
    # shuffling it, so repartition to balance the load.
    workbooks = files.select("file_path", "content").repartition(task_count(files))
    return _parse_workbooks(workbooks, headings, bytes)


def _parse_workbooks(
    workbooks: DataFrame, headings: dict[str, str], loader: Callable[[Any], bytes]
) -> DataFrame:
    """Parse (name, source) rows as in ``parse_sheet_rows``; ``loader`` returns a source's bytes."""
    schema = pa.schema(
        {"file_name": pa.string(), "error": pa.string(), "row_pos": pa.int64()}
        | {"yellow_cells": pa.int32()}
        | dict.fromkeys(headings, pa.string())
    )

    def parse_rows(name: str, content: bytes) -> Iterator[tuple]:
        columns = [None] * len(headings)
        try:
            for row_number, cells, yellow_count in xlsx.first_sheet(content):
                if row_number == 1:
                    col_by_heading = {
                        heading: col for col, heading in reversed(cells.items())
                    }
                    columns = [
                        col_by_heading.get(heading) for heading in headings.values()
                    ]
                elif row_number > 1:
                    yield name, None, row_number - 2, yellow_count, *map(
                        cells.get, columns
                    )
        except MemoryError:
            raise
        except Exception as error:
            yield name, f"{type(error).__name__}: {error}", *[None] * (len(schema) - 2)

    def read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sheets = (
            parse_rows(name, loader(source)) for name, source in arrow.to_rows(batches)
        )
        return arrow.to_batches(chain.from_iterable(sheets), schema)

    return workbooks.mapInArrow(read_sheets, from_arrow_schema(schema))


def read_keyword_workbooks(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a workbook or folder of workbooks into (non-empty keyword rows, unreadable files)."""
    path = storage.qualify_path(spark, path)
    if storage.is_file(path):
        folder, _, name = path.rpartition("/")
        file_stats = stat_files(spark, folder, [name])
        files = with_contents(file_stats.where(F.col("size_bytes") > 0), folder)
    else:
        file_stats = list_files(spark, path)
        files = read_files(spark, path)
    parsed_rows = materialize(parse_sheet_rows(files, KEYWORD_HEADINGS))
    failed_files = parsed_rows.where(F.col("error").isNotNull()).select(
        "file_name", "error"
    )
    rows = parsed_rows.join(failed_files, "file_name", "left_anti")
    rows = rows.select("file_name", "row_pos", *KEYWORD_HEADINGS)
    empty_files = file_stats.where(F.col("size_bytes") == 0)
    return (
        rows.dropna(how="all", subset=list(KEYWORD_HEADINGS)),
        failed_files.union(empty_files.select("file_path", lit("the file is empty"))),
    )


class StateWorkbooks:
    """A folder of ``<state>_final.xlsx`` workbooks that roll over to ``<state>_final_2.xlsx``, etc.

    A run writes all its workbooks to a staging folder before moving each to its final path, so
    partial workbooks are never published. The commit log in ``_commits`` tracks the workbooks that
    runs have written. Superseded workbooks that are not overwritten are renamed to
    ``<name>.superseded-<number>``. Other files in the folder are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = CommitLog(spark, folder)

    def current(self) -> list[str]:
        """Return the paths of the currently published workbooks."""
        paths = (f"{self._log.folder}/{name}" for name in self._log.head().paths)
        return list(filter(storage.is_file, paths))

    def publish(
        self,
        rows: DataFrame,
        headers: Column,
        cells: Column,
        highlight: Column,
        covers: Sequence[str] | None = None,
        rows_per_workbook: int = MAX_SHEET_ROWS,
    ) -> None:
        """Stage ``rows`` with ``stage_workbooks`` and publish the resulting workbooks.

        Replaces the workbooks of the states in ``covers``, including states that no longer have any
        rows. By default, all states are replaced.
        """
        folder = self._log.folder
        with storage.staging_folder(folder) as staging:
            written = stage_workbooks(
                rows, staging, headers, cells, highlight, rows_per_workbook
            )
            previous = set(self._log.head().paths) - written
            # Record old and new files first, so the next run tracks both if the moves fail midway.
            self._log.commit("staged", Commit(sorted(previous | written)))
            for name in written:
                storage.move(
                    f"{staging}/{name}{storage.STAGED_SUFFIX}", f"{folder}/{name}"
                )

        states = {*(covers or ()), *map(_parse_state, written)}
        stale = {
            name for name in previous if covers is None or _parse_state(name) in states
        }
        commit_number = self._log.count()
        for path in filter(
            storage.is_file, (storage.safe_join(folder, name) for name in stale)
        ):
            storage.move(path, f"{path}.superseded-{commit_number}")
        self._log.commit("published", Commit(sorted((previous - stale) | written)))

    def read(self, headings: dict[str, str]) -> DataFrame:
        """Read published rows as ``state``, ``sheet_pos``, the ``headings`` and ``is_yellow``."""
        rows = materialize(read_state_sheets(self._spark, self.current(), headings))
        part = regexp_extract("file_name", _FILE_NAME_PATTERN, 2).try_cast("int")
        running_total = F.sum("data_rows").over(
            Window.partitionBy("state").orderBy(part)
        )
        offsets = count_sheet_rows(rows).withColumn(
            "start", running_total - F.col("data_rows")
        )
        return rows.join(offsets, "file_name").select(
            "state",
            (F.col("start") + F.col("row_pos")).alias("sheet_pos"),
            *headings,
            "is_yellow",
        )


def stage_workbooks(
    rows: DataFrame,
    staging: str,
    headers: Column,
    cells: Column,
    highlight: Column,
    rows_per_workbook: int = MAX_SHEET_ROWS,
) -> set[str]:
    """Write ``rows`` to workbooks in ``staging`` and return the file names.

    ``sheet_pos`` is the zero-based row index within each ``state``. ``headers`` and ``cells`` are
    string arrays. Only the values are shuffled, and no task gets more rows than the largest
    workbook has. Each task renders its rows as XML and streams them to the output file.
    """
    if not 0 < rows_per_workbook <= MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds from 1 to {MAX_SHEET_ROWS} data rows")
    assigned_rows = materialize(
        _assign_rows_to_workbooks(rows, headers, cells, highlight, rows_per_workbook)
    )
    return _write_workbooks(assigned_rows, staging)


def read_state_sheets(
    spark: SparkSession, paths: list[str], headings: dict[str, str]
) -> DataFrame:
    """Parse workbooks as in ``parse_sheet_rows``, adding ``is_yellow``. Tasks open the files."""

    def read_bytes(path: str) -> bytes:
        with storage.open_file(path) as file:
            return file.read()

    assignments, num_tasks = _assign_files_to_tasks(
        spark, {path: storage.size(path) for path in paths}, "path"
    )
    workbooks = assignments.repartitionById(num_tasks, "task").select(
        urls.file_name("path"), "path"
    )
    rows = _parse_workbooks(workbooks.toDF("file_name", "path"), headings, read_bytes)
    return rows.withColumn("is_yellow", F.col("yellow_cells") >= len(headings))


def count_sheet_rows(rows: DataFrame) -> DataFrame:
    """Return ``state``, ``data_rows`` and ``yellow_rows`` per workbook. Fail on parse errors."""
    return (
        rows.groupBy("file_name")
        .agg(
            count("*").alias("data_rows"),
            count_if("is_yellow").alias("yellow_rows"),
            F.max("error").alias("error"),
        )
        .where(assert_true(F.col("error").isNull(), F.col("file_name")).isNull())
        .withColumn("state", regexp_extract("file_name", _FILE_NAME_PATTERN, 1))
        .drop("error")
    )


def _parse_state(path: str) -> str:
    return path.rpartition("/")[2].rpartition(_SUFFIX)[0]


def _assign_files_to_tasks(
    spark: SparkSession, sizes: dict[str, int], key_col: str
) -> tuple[DataFrame, int]:
    """Bin-pack files into tasks and return each file's ``task`` and the number of tasks.

    The total size per task is capped at the size of the largest file. Hash partitioning by name
    would put several full workbooks into the same task.
    """
    names = sorted(sizes, key=lambda name: (-sizes[name], name))
    task_ids, task_id, task_size = [], 0, 0
    for name in names:
        if (task_size := task_size + sizes[name]) > sizes[names[0]]:
            task_id, task_size = task_id + 1, sizes[name]
        task_ids.append(task_id)
    assignments = pa.table(
        [names, task_ids], schema=pa.schema({key_col: pa.string(), "task": pa.int32()})
    )
    return spark.createDataFrame(assignments), task_id + 1


def _assign_rows_to_workbooks(
    rows: DataFrame,
    headers: Column,
    cells: Column,
    highlight: Column,
    rows_per_workbook: int,
) -> DataFrame:
    """Assign each row a ``file_name`` and row ``number``. A file's first row holds the headers."""
    part = floor(F.col("sheet_pos") / rows_per_workbook) + 1
    part_suffix = when(part > 1, concat(lit("_"), part.cast("string"))).otherwise("")
    row_number = F.col("sheet_pos") % rows_per_workbook + 2
    return rows.select(
        concat("state", lit(_SUFFIX), part_suffix, lit(".xlsx")).alias("file_name"),
        row_number.alias("number"),
        when(row_number == 2, transform(headers, _render_cell_content)).alias(
            "headers"
        ),
        transform(cells, _render_cell_content).alias("cells"),
        highlight.alias("is_yellow"),
    )


def _render_row() -> Column:
    """Render a row from ``_assign_rows_to_workbooks`` as XML."""
    style = when(F.col("is_yellow"), f' s="{xlsx.YELLOW_STYLE}"').otherwise("")
    header = _row_xml(lit("1"), F.col("headers"), style=lit(""))
    return concat(
        when(F.col("number") == 2, header).otherwise(""),
        _row_xml(F.col("number").cast("string"), F.col("cells"), style),
    )


def _write_workbooks(
    assigned_rows: DataFrame, folder: str, zip64: bool = False
) -> set[str]:
    """Stage the workbooks and return their names. Rare files over 2 GB are rewritten with ZIP64."""

    def write_file(name: str, rows: Iterator[tuple]) -> tuple[str, bool]:
        try:
            with storage.create(
                storage.safe_join(folder, name + storage.STAGED_SUFFIX)
            ) as stream:
                xlsx.pack_sheet(stream, map(itemgetter(1), rows), zip64)
        except LargeZipFile:
            return name, False
        return name, True

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workbooks = groupby(arrow.to_rows(batches), itemgetter(0))
        return arrow.to_batches(
            (write_file(*workbook) for workbook in workbooks), schema
        )

    schema = pa.schema({"file_name": pa.string(), "fits": pa.bool_()})
    row_counts = dict(assigned_rows.groupBy("file_name").count().collect())
    assignments, num_tasks = _assign_files_to_tasks(
        assigned_rows.sparkSession, row_counts, "file_name"
    )
    results = (
        assigned_rows.join(broadcast(assignments), "file_name")
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("file_name", "number")
        .select("file_name", _render_row().cast("binary").alias("xml"))
        .mapInArrow(write_files, from_arrow_schema(schema))
        .collect()
    )
    if oversized := [name for name, succeeded in results if not succeeded]:
        _write_workbooks(
            assigned_rows.where(F.col("file_name").isin(oversized)), folder, zip64=True
        )
    return {name for name, _ in results}


def _render_cell_content(text: Column) -> Column:
    """Render the XML between a cell's ``<t`` and ``</t>``, or null if ``text`` is null."""
    escaped = concat(lit(' xml:space="preserve">'), _escape_cell_text(text))
    return when(text.rlike(_PLAIN_TEXT), concat(lit(">"), text)).otherwise(escaped)


def _row_xml(row_number: Column, cells: Column, style: Column) -> Column:
    """Render a sheet row using inline strings, so values are not parsed as numbers or formulas."""

    def render_cell(content: Column, index: Column) -> Column:
        prefix = concat(
            lit('<c r="'), _column_letters(index), row_number, lit('"'), style
        )
        suffix = concat(lit(' t="inlineStr"><is><t'), content, lit("</t></is></c>"))
        return concat(prefix, coalesce(suffix, lit("/>")))

    body = array_join(transform(cells, render_cell), "")
    return concat(lit('<row r="'), row_number, lit('">'), body, lit("</row>"))


def _escape_cell_text(text: Column) -> Column:
    """Strip invalid XML characters, truncate to the cell limit, and escape for XLSX and XML."""
    text = substring(
        regexp_replace(text, f"[{_FORBIDDEN_IN_XML}]", ""), 1, MAX_CELL_LENGTH
    )
    text = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        text = replace_literal(text, char, entity)
    return text


def _column_letters(index: Column) -> Column:
    """Convert a zero-based column index to Excel letters: A to Z, AA to ZZ, AAA and so on."""

    def get_letter(first_index: int, place_value: int) -> Column:
        position = floor((index - first_index) / place_value) % 26
        return when(index >= first_index, F.char(position + ord("A")))

    letters = concat_ws(
        "", get_letter(26 + 26**2, 26**2), get_letter(26, 26), get_letter(0, 1)
    )
    return (
        when(index < 26, F.char(index + ord("A")))
        .when(index < MAX_SHEET_COLUMNS, letters)
        .otherwise(raise_error(f"a sheet holds at most {MAX_SHEET_COLUMNS} columns"))
    )
