"""Tests for reading and writing XLSX. All workbooks, including corrupt ones, are synthetic."""

import io
import os
import tracemalloc
import zipfile
from pathlib import Path
from xml.dom import minidom

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, lit, sequence

from mainstreet.sources import xlsx
from mainstreet.sources.workbooks import StateWorkbooks, read_keyword_workbooks
from tests.handmade_workbooks import content_of, inline_string_cell, build_workbook
from tests.helpers import make_df, stopped_before_commit, collect_sorted_tuples
from tests.plain_readers import read_workbook_cells


def test_keyword_columns_are_resolved_by_header(spark, tmp_path):
    rows_xml = (
        f"<row r='1'>{inline_string_cell('A1', 'City')}{inline_string_cell('C1', 'State')}{inline_string_cell('AA1', 'Country')}</row>"
        f"<row r='2'><c r='A2' t='s'><v>0</v></c>{inline_string_cell('C2', 'Texas')}{inline_string_cell('AA2', 'US')}</row>"
        f"<row r='3'><c r='A3'><v>42</v></c>{inline_string_cell('C3', 'hidden by the merge')}</row>"
        f"<row r='4'>{inline_string_cell('A4', '')}{inline_string_cell('B4', 'other column')}</row>"
        f"<row r='9'><c/><c/><c t='inlineStr'><is><t>a_x000D_&amp;b</t></is></c></row>"
    )
    shared_strings = (
        "<si><r><t> El</t></r><r><t> Paso </t></r><rPh><t>hint</t></rPh></si>"
    )
    content = build_workbook(rows_xml, shared_strings, '<mergeCell ref="C2:C3"/>')
    (tmp_path / "good.xlsx").write_bytes(content)
    (tmp_path / "cut.xlsx").write_bytes(content[:200])
    (tmp_path / "broken.xlsx").write_bytes(
        build_workbook(rows_xml + "<row>", shared_strings)
    )
    (tmp_path / "empty.xlsx").touch()
    keywords, unreadable = read_keyword_workbooks(spark, str(tmp_path))
    assert collect_sorted_tuples(keywords) == [
        ("good.xlsx", 0, "US", "Texas", " El Paso ", None),
        ("good.xlsx", 1, None, None, "42", None),
        ("good.xlsx", 7, None, "a\r&b", None, None),
    ]
    assert collect_sorted_tuples(unreadable, "file_name") == [
        ("broken.xlsx",),
        ("cut.xlsx",),
        ("empty.xlsx",),
    ]


def publish(spark, output_dir, values_by_state, **options) -> StateWorkbooks:
    rows = [
        (state, *item)
        for state, values in values_by_state.items()
        for item in enumerate(values)
    ]
    workbooks = StateWorkbooks(spark, str(output_dir))
    workbooks.publish(
        make_df(spark, "state string, sheet_pos bigint, value string", reversed(rows)),
        headers=lit(["value"]),
        cells=array("value"),
        highlight=col("sheet_pos") % 2 == 1,
        **options,
    )
    return workbooks


def names(workbooks: StateWorkbooks) -> list[str]:
    """Return the current workbooks' file names, asserting their directory tree has no others."""
    paths = [Path(path.removeprefix("file:")) for path in workbooks.current()]
    assert sorted(paths[0].parent.rglob("*_final*.xlsx")) == sorted(paths)
    return sorted(path.name for path in paths)


def test_values_order_and_fill_round_trip_across_numbered_workbooks(spark, tmp_path):
    unchanged = [
        "007",
        "=1+1",
        " a\r\nb\t",
        "<&>]]>",
        "_x0041__x0041_",
        "🔧" * 32_767,
        None,
    ] * 3
    sanitized = {"a\x00\x0b\x1fb": "ab", "": None, "x" * 40_000: "x" * 32_767}
    workbooks = publish(
        spark, tmp_path, {"nj": [*unchanged, *sanitized]}, rows_per_workbook=2
    )
    assert names(workbooks)[:3] == [
        "nj_final.xlsx",
        "nj_final_10.xlsx",
        "nj_final_11.xlsx",
    ]
    assert collect_sorted_tuples(workbooks.read({"value": "value"})) == [
        ("nj", position, value, position % 2 == 1)
        for position, value in enumerate([*unchanged, *sanitized.values()])
    ]


def test_independent_reader_parses_wide_workbook(spark, tmp_path):
    workbooks = StateWorkbooks(spark, str(tmp_path))
    cells = sequence(lit(1), lit(703)).cast("array<string>")
    df = make_df(spark, "state string, sheet_pos bigint", [("nj", 0)])
    workbooks.publish(df, cells, cells, lit(True))
    (content,) = map(content_of, workbooks.current())
    sheet = read_workbook_cells(content)
    assert sheet[1] == sheet[2]
    assert (
        sheet[2].items()
        >= {"A": "1", "Z": "26", "AA": "27", "ZZ": "702", "AAA": "703"}.items()
    )
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        assert all(
            minidom.parseString(archive.read(part)) for part in archive.namelist()
        )
    assert [highlight_count for _, _, highlight_count in xlsx.first_sheet(content)] == [
        0,
        703,
    ]


def test_rerun_supersedes_workbooks_for_covered_states(spark, tmp_path):
    (tmp_path / "nj_notes.xlsx").write_text("not the job's")
    publish(spark, tmp_path, {"nj": "abc", "ny": "d", "tx": "e"}, rows_per_workbook=2)
    workbooks = publish(spark, tmp_path, {"nj": "f"}, covers=["nj", "ny"])
    assert names(workbooks) == ["nj_final.xlsx", "tx_final.xlsx"]
    assert collect_sorted_tuples(workbooks.read({"value": "value"}), "value") == [
        ("e",),
        ("f",),
    ]
    assert publish(spark, tmp_path, {}).read({"value": "value"}).isEmpty()
    assert [file.name for file in tmp_path.rglob("*.xlsx")] == ["nj_notes.xlsx"]
    assert len(list(tmp_path.glob("*.superseded-*"))) == 4


def test_failure_before_commit_preserves_previous_workbooks(spark, tmp_path):
    workbooks = publish(spark, tmp_path, {"nj": "a"})
    with stopped_before_commit(tmp_path.name):
        publish(spark, tmp_path, {"nj": "b", "ny": "c"})
    assert collect_sorted_tuples(
        workbooks.read({"value": "value"}), "state", "value"
    ) == [("nj", "a")]
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "_commits",
        "nj_final.xlsx",
    ]


def test_worker_crash_during_write_leaves_no_partial_workbook(
    spark, tmp_path, monkeypatch
):
    pack_sheet = xlsx.pack_sheet

    def crash_on_first_attempt(stream, rows, zip64):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a workbook")
            (tmp_path / "died").touch()
            os._exit(1)
        pack_sheet(stream, rows, zip64)

    monkeypatch.setattr(xlsx, "pack_sheet", crash_on_first_attempt)
    workbooks = publish(spark, tmp_path, {"nj": "ab"})
    assert (tmp_path / "died").exists()
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "_commits",
        "died",
        "nj_final.xlsx",
    ]
    assert collect_sorted_tuples(workbooks.read({"value": "value"}), "value") == [
        ("a",),
        ("b",),
    ]


def test_rejects_rows_per_workbook_above_sheet_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="data rows"):
        publish(spark, tmp_path, {}, rows_per_workbook=1_048_576)


def test_oversized_sheet_is_rewritten_with_zip64(spark, tmp_path, monkeypatch):
    pack_sheet = xlsx.pack_sheet

    def pack_with_low_zip64_limit(stream, rows, zip64):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(zipfile, "ZIP64_LIMIT", 20_000)
            pack_sheet(stream, rows, zip64)

    monkeypatch.setattr(xlsx, "pack_sheet", pack_with_low_zip64_limit)
    workbooks = publish(spark, tmp_path, {"nj": ["x" * 900] * 50, "ny": "a"})
    assert workbooks.read({"value": "value"}).count() == 51


def test_reads_single_workbook_by_path(spark, tmp_path):
    content = build_workbook(
        f"<row>{inline_string_cell('A1', 'City')}</row><row>{inline_string_cell('A2', 'Waco')}</row>"
    )
    for name in ("_key[words].xlsx", "other.xlsx"):
        (tmp_path / name).write_bytes(content)
    keywords, unreadable = read_keyword_workbooks(
        spark, str(tmp_path / "_key[words].xlsx")
    )
    assert collect_sorted_tuples(keywords, "file_name", "city") == [
        ("_key[words].xlsx", "Waco")
    ]
    assert unreadable.isEmpty()


def test_sheet_reader_memory_does_not_grow_with_row_count():
    def measure_peak_memory(num_rows: int) -> int:
        content = build_workbook(
            f"<row>{inline_string_cell('A', 'some text') * 3}</row>" * num_rows
        )
        tracemalloc.start()
        try:
            assert sum(1 for _ in xlsx.first_sheet(content)) == num_rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(20_000) < 1.5 * measure_peak_memory(2_000)


@pytest.mark.parametrize("step", ["pack_sheet", "first_sheet"])
def test_each_task_processes_at_most_one_full_workbook(
    spark, tmp_path, monkeypatch, as_if_large, step
):
    original_step = getattr(xlsx, step)
    marker_dir = tmp_path / "tasks"

    def spy_step(*args):
        (marker_dir / str(TaskContext.get().partitionId())).touch()
        return original_step(*args)

    marker_dir.mkdir()
    monkeypatch.setattr(xlsx, step, spy_step)
    workbooks = publish(
        spark, tmp_path / "books", {"nj": "x" * 24}, rows_per_workbook=2
    )
    assert collect_sorted_tuples(workbooks.read({"value": "value"}), "sheet_pos") == [
        (n,) for n in range(24)
    ]
    assert len(list(marker_dir.iterdir())) == 12
