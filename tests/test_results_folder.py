"""Tests for the columns, quoting and file names of per-city CSV files."""

from mainstreet.fields import FIELDS
from mainstreet.sources.results_folder import ResultsFolder, stage_city_files
from tests.by_hand import HEADERS
from tests.helpers import make_df, collect_sorted_tuples
from tests.plain_readers import parse_csv_records

RECORDS_SCHEMA = (
    "state string, search_city string, profile_url string, city_pos int, industry_pos int, "
    f"card_pos int, extras map<string, string>, {', '.join(f'{name} string' for name in FIELDS)}"
)


def record(city: str, card_pos: int, **overrides) -> dict:
    position = {"city_pos": 0, "industry_pos": 0, "card_pos": card_pos}
    return {"state": "nj", "search_city": city, "emails": "[]"} | position | overrides


def publish(spark, output_dir, rows: list[dict]) -> list[tuple]:
    records = make_df(spark, RECORDS_SCHEMA, rows)
    cities = records.select("state", "search_city").distinct()
    results = ResultsFolder(spark, str(output_dir))
    with results.publishing() as staging_dir:
        stage_city_files(cities, records, staging_dir)
    return collect_sorted_tuples(
        results.city_totals(cities), "search_city", "data_rows", "rows_with_emails"
    )


def test_each_city_has_its_own_columns_and_values_round_trip(
    spark, tmp_path, at_both_sizes
):
    special_chars = ' "Caf\xe9",\\\r\nsecond line\r'
    rows = [
        record(
            "a", 1, business_name=special_chars, extras=[("x,y", "1"), ("emails", "2")]
        ),
        record("a", 0, emails="['a@example.com']", extras=[("", "3")]),
        record("b", 0),
    ]
    assert publish(spark, tmp_path, rows) == [("a", 2, 1), ("b", 1, 0)]
    assert parse_csv_records((tmp_path / "a_nj.csv").read_bytes().decode()) == [
        [*HEADERS, "", "emails (profile)", "x,y"],
        ["", "", "", "", "", "", "['a@example.com']", "", "3", "", ""],
        ["", special_chars, "", "", "", "", "[]", "", "", "2", "1"],
    ]
    assert parse_csv_records((tmp_path / "b_nj.csv").read_text())[0] == HEADERS


def test_files_with_unusual_city_names_are_published_and_superseded(spark, tmp_path):
    cities = sorted(["", ".dot", "Alpha", "alpha", "a+b c", "d%27x", "s\xe3o:[1]*"])
    totals = publish(spark, tmp_path, [record(city, 0) for city in cities])
    assert totals == [(city, 1, 0) for city in cities]
    assert {path.name for path in tmp_path.glob("*.csv")} == {
        f"{city}_nj.csv" for city in cities
    }
    assert publish(spark, tmp_path, []) == []
    assert not list(tmp_path.glob("*.csv"))
    assert len(list(tmp_path.glob("*.superseded-*"))) == len(cities)
