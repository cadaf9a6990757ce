"""Tests for reading and writing CSV. All files, including malformed ones, are synthetic."""

import json
import random

import pandas as pd
import pytest
from pyspark.sql.functions import from_json, lit

from mainstreet.fields import FIELDS, HEADERS
from mainstreet.plans.city_files import city_file_scan
from mainstreet.sources import city_files
from mainstreet.sources.files import list_files, unpack
from tests.helpers import (
    assert_same_rows,
    make_df,
    listing,
    collect_rows,
    read_snapshot,
    collect_sorted_tuples,
)
from tests.plain_readers import parse_csv_records, read_csv_rows


def read_listings(spark, folder):
    return city_files.to_listings(
        city_files.read_city_records(spark, str(folder)), [""]
    )


def test_split_records_matches_standard_csv_reader_on_random_text(spark):
    rng = random.Random(2)
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\\", "\n", "\r\n"]
    texts = ["h,i,j\n" + "".join(rng.choices(tokens, k=30)) for _ in range(1500)]
    files_df = make_df(spark, "file int, content string", enumerate(texts))
    files_df = files_df.withColumn("first_row", lit(0))
    actual = [[] for _ in texts]
    for row in sorted(
        collect_rows(city_files.split_records(files_df)), key=lambda row: row["row_pos"]
    ):
        actual[row["file"]].append(
            None if row["problem"] == "unclosed_quote" else row["cells"]
        )
    assert actual == [parse_csv_records(text) for text in texts]


@pytest.mark.parametrize("piece_bytes", [5, 37])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = ["a", "é", " ", ",", ",", '"', ',"', '""', "\n", "\n", "\r\n"]
    headers = [
        "h,i,j\n",
        '\N{ZERO WIDTH NO-BREAK SPACE}"h\n",i\r\n',
        "\n" * 40 + "h,i,j\n",
    ]
    for i in range(150):
        text = rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(150)))
        (tmp_path / f"{i}_nj.csv").write_bytes(text.encode())

    def read_records():
        return city_files.read_city_records(spark, str(tmp_path)).where("row_pos >= 0")

    expected = collect_sorted_tuples(read_records())
    monkeypatch.setattr(city_files, "PIECE_BYTES", piece_bytes)
    assert len(expected) > 500 and collect_sorted_tuples(read_records()) == expected


def test_long_quoted_value_is_not_truncated(spark):
    files_df = make_df(
        spark, "first_row int, content string", [(0, 'a\n"' + 'x"",\n' * 200_000 + '"')]
    )
    (row,) = collect_rows(city_files.split_records(files_df).where("row_pos = 0"))
    assert row["cells"] == ['x",\n' * 200_000]


def test_random_values_and_edge_case_city_names_round_trip(spark, tmp_path):
    rng = random.Random(3)
    tokens = ["a", "ñ🔧", " ", ",", '"', "\\", "\n", "\r", "#", "N/A", "\t", "'", "\0"]
    cities = ["a b", "100%", "a+b", "a/b", "x=y", "cañon", "_x", "", "007", "a:b*"]
    rows = [
        listing(i, search_city=rng.choice(cities))
        | {
            name: "".join(rng.choices(tokens, k=rng.randrange(5))) or None
            for name in FIELDS
        }
        for i in range(1500)
    ] + [listing(-1) | dict.fromkeys(FIELDS)]
    city_files.write_city_files(
        make_df(spark, "listings", rows), str(tmp_path), ["row_pos"]
    )
    assert_same_rows(read_listings(spark, tmp_path).drop("file_name", "row_pos"), rows)


def test_large_city_is_written_by_multiple_tasks_in_order(spark, tmp_path):
    rows = [listing(i) for i in range(2000)]
    shuffled_df = make_df(spark, "listings", random.Random(4).sample(rows, len(rows)))
    city_files.write_city_files(shuffled_df, str(tmp_path), ["row_pos"])
    written_rows = read_csv_rows(tmp_path)
    assert len(list(tmp_path.rglob("part-*.csv"))) > 1
    assert list(written_rows[0]) == list(HEADERS.values())
    assert [row["business name"] for row in written_rows] == [
        row["business_name"] for row in rows
    ]


def test_overwriting_a_city_preserves_other_partitions(spark, tmp_path):
    for rows in ([listing(1), listing(2, search_city="other")], [listing(3)]):
        city_files.write_city_files(
            make_df(spark, "listings", rows), str(tmp_path), ["row_pos"]
        )
    names = collect_sorted_tuples(
        read_listings(spark, tmp_path), "search_city", "business_name"
    )
    assert names == [("other", "Shop 2"), ("sampleton", "Shop 3")]


def test_output_file_is_readable_after_manual_edit(spark, tmp_path):
    city_files.write_city_files(
        make_df(spark, "listings", [listing(1)]), str(tmp_path), ["row_pos"]
    )
    (file,) = tmp_path.rglob("part-*.csv")
    file.write_text(file.read_text().replace("Shop 1", "Shop One"))
    assert collect_sorted_tuples(read_listings(spark, tmp_path), "business_name") == [
        ("Shop One",)
    ]


def make_listing_with_extras(spark, extras: dict[str, str]):
    return make_df(spark, "listings", [listing(1)]).withColumn(
        "extras", from_json(lit(json.dumps(extras)), "map<string, string>")
    )


def test_extra_fields_with_valid_names_become_columns(spark, tmp_path):
    valid_extras = {"a.b c": "3", "teaser": "4"} | {
        f"class-{n}": str(n) for n in range(150)
    }
    df = make_listing_with_extras(spark, valid_extras | {"": "1", "Industry": "2"})
    city_files.write_city_files(df, str(tmp_path), ["row_pos"], "extras")
    (row,) = read_csv_rows(tmp_path)
    assert row.items() >= valid_extras.items()
    assert json.loads(row["other fields"]) == {"": "1", "Industry": "2"}


def test_write_raises_when_fields_exceed_sheet_column_limit(spark, tmp_path):
    df = make_listing_with_extras(spark, {str(i): "x" for i in range(16_385)})
    with pytest.raises(ValueError, match="different fields"):
        city_files.write_city_files(df, str(tmp_path), ["row_pos"], "extras")


def test_files_with_different_headers_align_as_in_pandas(spark, tmp_path):
    included_files = {
        "a_nj.csv": 'industry,business name,address,teaser\nRetail,NA,"1 Elm, NJ",ad\n',
        "b_nj.csv": "address,phone number,business name\r\n 2 Oak ,555,None\r\n\r\nshort\r\n",
        "c_nj.csv": "emails,address\n",
        "_nj.csv": "address\nin a file that Spark takes for hidden\n",
        "odd: [name]*_nj.csv": "address\n3 Ash\n",
    }
    skipped_files = {
        "empty_nj.csv": "\r\n",
        "nj_a.csv": "address\nx\n",
        "a_NJ.csv": "address\nx\n",
    }
    for name, content in (included_files | skipped_files).items():
        (tmp_path / name).write_bytes(content.encode())
    combined_pdf = pd.concat(
        pd.read_csv(tmp_path / name, dtype=str) for name in included_files
    )
    combined_pdf = combined_pdf.reindex(columns=list(HEADERS.values())).set_axis(
        FIELDS, axis="columns"
    )
    expected = (
        combined_pdf.astype(object).where(combined_pdf.notna(), None).to_dict("records")
    )
    records_df = city_files.read_city_records(spark, str(tmp_path), ["nj"])
    assert_same_rows(city_files.to_listings(records_df).select(*FIELDS), expected)


def test_malformed_records_are_quarantined_with_original_row_position(spark, tmp_path):
    (folder := tmp_path / "in").mkdir()
    (folder / "a_nj.csv").write_text('address\n1,too many\n2 Oak\n"3 cut off\n')
    valid_df = city_file_scan(
        spark, str(tmp_path), output=str(tmp_path), city_folder=str(folder)
    )
    assert collect_sorted_tuples(valid_df, "row_pos", "address") == [(1, "2 Oak")]
    quarantine_df = read_snapshot(spark, tmp_path / "quarantine")
    assert collect_sorted_tuples(quarantine_df, "file_name", "row_pos", "reason") == [
        ("a_nj.csv", 0, "too_many_fields"),
        ("a_nj.csv", 2, "unclosed_quote"),
    ]


@pytest.mark.parametrize("most_direct", [10, 1], ids=["directly", "by tasks"])
def test_unpacked_files_are_listed_with_their_sizes(
    spark, tmp_path, monkeypatch, most_direct
):
    monkeypatch.setattr("mainstreet.sources.files.MAX_DIRECT_LISTING", most_direct)
    files = [("top.csv", "é"), ("a/b/_empty", ""), ("a/x y.gz", "abc")]
    folder = unpack(
        make_df(spark, "path string, content string", files), "path", str(tmp_path)
    )
    sizes = dict(collect_sorted_tuples(list_files(spark, folder)))
    assert sizes == {"top.csv": 2, "a/b/_empty": 0, "a/x y.gz": 3}


def test_unpack_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark, "path string, content string", [("../outside.csv", "x")]
    )
    with pytest.raises(Exception, match="leaves its folder"):
        unpack(archive_df, "path", str(tmp_path / "inside"))
    assert not (tmp_path / "outside.csv").exists()


def test_large_directory_read_matches_direct_read_without_file_scan(
    spark, tmp_path, monkeypatch
):
    partition = "state=nj/search_city=a"
    included_files = [
        "a_nj.csv",
        "_b_nj.csv",
        ".c_nj.csv",
        "odd: [x]*_nj.csv",
        f"{partition}/part-1.csv",
    ]
    skipped_files = [
        "a_ny.csv",
        "a_nj.csv.old",
        f"{partition}/_nj.csv",
        f"{partition}/.x_nj.csv",
        f"{partition}/x.csv",
    ]
    (tmp_path / partition).mkdir(parents=True)
    (tmp_path / "empty_nj.csv").touch()
    for name in included_files + skipped_files:
        (tmp_path / name).write_text(f"address\n{name}\n")
    expected = collect_sorted_tuples(
        city_files.read_city_records(spark, str(tmp_path), ["nj"])
    )
    monkeypatch.setattr("mainstreet.sources.files.MAX_DIRECT_LISTING", 1)
    records_df = city_files.read_city_records(spark, str(tmp_path), ["nj"])
    assert collect_sorted_tuples(records_df) == expected and {
        row[0] for row in expected
    } == set(included_files)
    assert not any(path.endswith(".csv") for path in records_df.inputFiles())


def test_write_csv_uses_deterministic_names_and_matches_spark_output(spark, tmp_path):
    texts = [" a ", 'b"', "c,\\", "d\r", "e\n", "#", "", "ñ%/:=?*[]^{'", "f\t"]
    df = make_df(
        spark, "name string, a string, b int", [(text, text, None) for text in texts]
    )
    city_files.write_csv(df, str(tmp_path / "ours"), ["name"], ["a"], ["b", "a"])
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.select("name", "b", "a").write.partitionBy("name").csv(
        str(tmp_path / "plain"),
        header=True,
        escape='"',
        emptyValue="",
        **whitespace_options,
    )
    actual, expected = (
        {file.parent.name: file.read_bytes() for file in tmp_path.glob(pattern)}
        for pattern in ("ours/*/part-00000.csv", "plain/*/part-*.csv")
    )
    assert actual == expected and len(list(tmp_path.glob("ours/*"))) == len(texts)


def test_overwriting_a_city_with_fewer_rows_removes_stale_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(city_files, "ROWS_PER_FILE", 2)
    for rows in ([listing(i) for i in range(50)], [listing(99)]):
        city_files.write_city_files(
            make_df(spark, "listings", rows), str(tmp_path), ["row_pos"]
        )
        written_names = [row["business name"] for row in read_csv_rows(tmp_path)]
        assert written_names == [row["business_name"] for row in rows]
        assert len(list(tmp_path.rglob("*.csv"))) >= len(rows) / 2
    assert spark.read.csv(str(tmp_path), header=True).count() == 1
