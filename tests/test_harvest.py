"""Test the output of the harvest and cleanup jobs and their recovery after an interrupted run."""

from pathlib import Path

import pytest

from mainstreet.operators.turnover import compute_weekly_changes
from mainstreet.plans import harvests, reports
from mainstreet.plans.extraction import zip_dimension
from mainstreet.sources.city_files import write_city_files
from mainstreet.sources.harvest_folder import HarvestFolder
from mainstreet.sources.workbooks import StateWorkbooks
from tests.by_hand import HEADERS, SITE_ROOT, ReferenceImplementation, group_rows
from tests.handmade_workbooks import content_of, inline_string_cell, build_workbook
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_at,
    make_fetch,
    make_df,
    listing,
    read_snapshot,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)
from tests.plain_readers import parse_csv_records, read_csv_rows, read_workbook_cells


@pytest.fixture(scope="module")
def tiny_site(spark, tmp_path_factory) -> str:
    """Create a fake directory site with three cities; the last repeats a listing from the first."""
    cards = {"alpha": "ba", "new%20beta": "acx", "gamma": "b"}
    city_links = "".join(f'<li><a href="/nj/{city}">' for city in [*cards, "too/deep"])
    pages = [("home", SITE_ROOT, f'<div class="cities-container"><ul>{city_links}')]
    for city, names in cards.items():
        cards_html = "".join(
            f'<div class="card"><a href="/{name}"></a></div>' for name in names
        )
        url = f"{SITE_ROOT}results?term=Retail&where={city},%20nj"
        pages.append(("results", url, f'<div class="list-container">{cards_html}'))
    profile_template = (
        '<div class="business-details"><p class="business-name">{}<p class="teaser">Sale'
        '<p class="address">{} Elm St, NJ 07001'
    )
    pages += [
        ("profile", SITE_ROOT + n, profile_template.format(n, 1 if n == "c" else 2))
        for n in "abc"
    ]
    sheet = [("Country", "State"), ("United States", "New Jersey"), ("", "Atlantis")]
    rows = (
        f"<row>{inline_string_cell(f'A{row_num}', country)}{inline_string_cell(f'B{row_num}', state)}</row>"
        for row_num, (country, state) in enumerate(sheet, 1)
    )
    fetches = [
        make_fetch(n, url, html, kind=kind) for n, (kind, url, html) in enumerate(pages)
    ]
    zip_html = '<table class="inner_table"><tr><tr><tr><td>07001<td>Town<td>County'
    return write_tables(
        tmp_path_factory.mktemp("site"),
        keyword_workbooks=[
            ("good.xlsx", build_workbook("".join(rows))),
            ("bad.xlsx", b"not a workbook"),
        ],
        directory_pages=fetches,
        website_pages=[],
        zip_pages=[make_fetch(1, "https://zips.example.org/New%20Jersey/", zip_html)],
        visited_profiles=[(SITE_ROOT + "b", "nj", None), (SITE_ROOT + "c", "ny", None)],
    )


def read_business_names_by_city(output_dir: Path) -> dict[str, list[str]]:
    return {
        city_dir.name.removeprefix("search_city="): [
            row["business name"] for row in read_csv_rows(city_dir)
        ]
        for city_dir in (output_dir / "cities" / "state=nj").iterdir()
    }


def read_workbook_rows(spark, output_dir: Path) -> list[list]:
    (path,) = StateWorkbooks(spark, str(output_dir / "workbooks")).current()
    assert path.endswith("/nj_final.xlsx")
    return [
        list(cells.values()) for cells in read_workbook_cells(content_of(path)).values()
    ]


def test_restarted_harvest_completes_missing_cities(spark, tiny_site, tmp_path):
    with stopped_before_commit("records", after=1):
        harvests.directory_harvest(spark, tiny_site, output=str(tmp_path), waves=3)
    assert read_business_names_by_city(tmp_path) == {"alpha": ["b", "a"]}

    records_df = harvests.directory_harvest(spark, tiny_site, output=str(tmp_path))
    assert records_df.count() == 4
    assert read_business_names_by_city(tmp_path) == {
        "alpha": ["b", "a"],
        "new_beta": ["c", ""],
    }
    assert list(read_csv_rows(tmp_path / "cities")[0]) == [
        *HEADERS,
        "profile_url",
        "teaser",
    ]
    finished_df = HarvestFolder(spark, str(tmp_path)).finished_cities.read()
    assert collect_sorted_tuples(finished_df, "search_city") == [
        ("alpha",),
        ("gamma",),
        ("new_beta",),
    ]
    assert collect_sorted_tuples(
        read_snapshot(spark, tmp_path / "planning_problems")
    ) == [
        ("malformed_city_link", SITE_ROOT + "nj/too/deep"),
        ("unknown_state", "Atlantis"),
        ("unreadable_workbook", "bad.xlsx"),
    ]


@pytest.mark.parametrize("stop", [("visited", 1), ("staged_cities", 0)])
def test_interrupted_resume_does_not_lose_or_duplicate_records(
    spark, tiny_site, tmp_path, stop
):
    with stopped_before_commit(*stop):
        harvests.harvest_resume(spark, tiny_site, output=str(tmp_path))
    assert harvests.harvest_resume(spark, tiny_site, output=str(tmp_path)).isEmpty()
    assert read_business_names_by_city(tmp_path) == {
        "alpha": ["a"],
        "new_beta": ["c", ""],
    }
    visited_df = (
        HarvestFolder(spark, str(tmp_path)).visited.read().filter("state = 'nj'")
    )
    assert collect_sorted_tuples(visited_df, "profile_url") == [
        (SITE_ROOT + name,) for name in "abcx"
    ]


def test_report_rerun_reuses_completed_harvest(spark, tiny_site, tmp_path):
    with stopped_before_commit("workbooks"):
        reports.harvest_to_report(spark, tiny_site, output=str(tmp_path))
    city_files = sorted((tmp_path / "cities").rglob("*"))
    end_to_end_df = reports.harvest_to_report(spark, tiny_site, output=str(tmp_path))
    assert sorted((tmp_path / "cities").rglob("*")) == city_files

    header, *rows = read_workbook_rows(spark, tmp_path)
    assert header == [*HEADERS, "zip_code", "city", "county"]
    assert [row[1] for row in rows] == ["c", "b", "a"]
    workbook_df = StateWorkbooks(spark, str(tmp_path / "workbooks")).read(
        reports.WORKBOOK_HEADINGS
    )
    expected_flags = [("a", True), ("b", True), ("c", False)]
    assert (
        collect_sorted_tuples(workbook_df, "business_name", "is_yellow")
        == expected_flags
    )

    standalone_df = reports.state_cleanup_report(
        spark, tiny_site, city_folder=str(tmp_path / "cities")
    )
    common_cols = [
        name for name in standalone_df.columns if name in end_to_end_df.columns
    ]
    assert collect_sorted_tuples(standalone_df, *common_cols) == collect_sorted_tuples(
        end_to_end_df, *common_cols
    )


def test_targeted_harvest_rejects_unknown_industry(spark, tiny_site):
    with pytest.raises(ValueError, match="unknown industries: Alchemy"):
        harvests.targeted_harvest(spark, tiny_site, industries=["Retail", "Alchemy"])


def test_keep_extras_workbook_retains_all_but_dropped_columns(
    spark, tiny_site, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "a_nj.csv").write_text(
        "teaser,address,badge,business name\nad,NJ 07001,gold,Shop\n"
    )
    (input_dir / "b_nj.csv").write_text("address,rating\n")
    drop_cols = {"nj": ["teaser", "in no file"]}
    reports.state_cleanup_keep_extras(
        spark,
        tiny_site,
        output=str(tmp_path),
        city_folder=str(input_dir),
        drop=drop_cols,
    )
    assert read_workbook_rows(spark, tmp_path) == [
        ["address", "badge", "business name", "rating", "zip_code", "city", "county"],
        ["NJ 07001", "gold", "Shop", None, "07001", "Town", "County"],
    ]


def test_sample_harvest_names_outputs_by_state_and_city(spark, small_dir, tmp_path):
    result_df = harvests.keyword_sample_harvest(
        spark, small_dir, output=str(tmp_path), profiles=2
    )
    expected = [
        row
        for row in ReferenceImplementation(small_dir).keyword_sample_harvest()
        if row["card_pos"] < 2
    ]
    assert_same_rows(result_df, expected)
    named_rows = (
        dict(row, name=f"name={row['state']}_{row['city'].lower()}") for row in expected
    )
    partitions = (tmp_path / "keyword_sample").glob("name=*")
    assert {
        partition.name: len(read_csv_rows(partition)) for partition in partitions
    } == {name: len(group) for name, group in group_rows(named_rows, "name").items()}


def test_states_without_zip_page_are_reported(spark, tiny_site, tmp_path):
    zip_dimension(spark, tiny_site, output=str(tmp_path))
    missing_states = collect_sorted_tuples(
        read_snapshot(spark, tmp_path / "states_without_zips"), "state"
    )
    assert len(missing_states) == 56 and ("nj",) not in missing_states


def test_state_report_rerun_overwrites_only_input_states(
    spark, tmp_path, at_both_sizes
):
    places = [(state, "07001", "Town", "County") for state in ("nj", "ny", "tx")]
    first_batch = [listing(1), listing(2, state="ny"), listing(3, state="tx")]
    second_batch = [*map(listing, range(4, 300)), listing(3, state="tx", address=None)]
    for run, rows in enumerate([first_batch, second_batch]):
        input_dir = write_tables(tmp_path / str(run), listings=rows, zip_places=places)
        report_df = reports.state_report(spark, input_dir, output=str(tmp_path))
    assert collect_sorted_tuples(report_df, "listing_id") == [
        (2,),
        *((listing_id,) for listing_id in range(4, 300)),
    ]
    files = sorted(path for path in report_df.inputFiles() if "state=nj" in path)
    addresses = [
        row.address for path in files for row in spark.read.parquet(path).collect()
    ]
    assert addresses == sorted(addresses)


def test_resume_appends_to_preexisting_city_files(spark, tiny_site, tmp_path):
    existing_df = make_df(
        spark, "listings", [listing(1, search_city="alpha", business_name="b")]
    )
    write_city_files(existing_df, str(tmp_path / "cities"), ["row_pos"])
    harvests.harvest_resume(spark, tiny_site, output=str(tmp_path))
    assert read_business_names_by_city(tmp_path) == {
        "alpha": ["b", "a"],
        "new_beta": ["c", ""],
    }


def create_fake_directory_site(folder: Path, business_by_link: dict[str, str]) -> str:
    """Create a fake directory site with one business per city link."""
    city_links = "".join(f'<li><a href="/{link}">' for link in business_by_link)
    pages = [("home", SITE_ROOT, f'<div class="cities-container"><ul>{city_links}')]
    for link, name in business_by_link.items():
        url = "{}results?term=Retail&where={},%20{}".format(
            SITE_ROOT, *reversed(link.split("/"))
        )
        card_html = f'<div class="list-container"><div class="card"><a href="/{name}">'
        profile_html = f'<div class="business-details"><p class="business-name">{name}'
        pages += [
            ("results", url, card_html),
            ("profile", SITE_ROOT + name, profile_html),
        ]
    sheet = (
        f"<row>{inline_string_cell('A1', 'Country')}{inline_string_cell('B1', 'State')}</row>"
        f"<row>{inline_string_cell('A2', 'United States')}{inline_string_cell('B2', 'New Jersey')}</row>"
    )
    return write_tables(
        folder,
        keyword_workbooks=[("keywords.xlsx", build_workbook(sheet))],
        directory_pages=[
            make_fetch(n, *page, kind=kind) for n, (kind, *page) in enumerate(pages)
        ],
        website_pages=[],
    )


def test_restart_distinguishes_two_links_to_same_city(spark, tmp_path):
    site_dir = create_fake_directory_site(
        tmp_path / "in", {"nj/alpha": "a", "nj/beta": "b", "NJ/alpha": "c"}
    )
    with stopped_before_commit("records", after=1):
        harvests.directory_harvest(spark, site_dir, output=str(tmp_path), waves=3)
    records_df = harvests.directory_harvest(spark, site_dir, output=str(tmp_path))
    assert collect_sorted_tuples(records_df, "business_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert read_business_names_by_city(tmp_path) == {"alpha": ["a", "c"], "beta": ["b"]}


def test_targeted_harvests_are_isolated_by_state(spark, tmp_path):
    site_dir = create_fake_directory_site(
        tmp_path / "in", {"ca/alpha": "ca", "nj/beta": "nj"}
    )
    for state in ("ca", "nj"):
        options = {"output": str(tmp_path), "states": [state], "industries": ["Retail"]}
        records_df = harvests.targeted_harvest(spark, site_dir, **options)
        assert collect_sorted_tuples(records_df, "state", "business_name") == [
            (state, state)
        ]
        written_rows = read_csv_rows(tmp_path / f"{state}_retail" / "cities")
        assert [row["business name"] for row in written_rows] == [state]


def test_results_folder_is_flat_and_rerun_replaces_only_published_files(
    spark, tiny_site, tmp_path
):
    def publish(**options):
        return reports.results_folder_publish(
            spark, tiny_site, output=str(tmp_path), **options
        )

    (tmp_path / "mine_nj.csv").write_text("address\nNJ 07001\n")
    assert collect_sorted_tuples(publish(rows_per_workbook=2)) == [
        ("alpha_nj.csv", "city", "nj", "alpha", 2, 0, None),
        ("gamma_nj.csv", "city", "nj", "gamma", 0, 0, None),
        ("new_beta_nj.csv", "city", "nj", "new_beta", 2, 0, None),
        ("nj_final.xlsx", "report", "nj", None, 2, None, 1),
        ("nj_final_2.xlsx", "report", "nj", None, 1, None, 1),
    ]
    header, *rows = parse_csv_records((tmp_path / "alpha_nj.csv").read_text())
    assert header == [*HEADERS, "teaser"] and [row[1] for row in rows] == ["b", "a"]
    assert (tmp_path / "gamma_nj.csv").read_bytes() == b"\n"

    (tmp_path / "alpha_nj.csv").write_text("spoilt")
    published_names = {
        name for (name,) in collect_sorted_tuples(publish(), "file_name")
    }
    assert parse_csv_records((tmp_path / "alpha_nj.csv").read_text()) == [header, *rows]
    sheet = read_workbook_cells((tmp_path / "nj_final.xlsx").read_bytes())
    assert [cells["B"] for cells in sheet.values()] == ["business name", "c", "b", "a"]
    other_names = {
        path.name.partition("-")[0] for path in tmp_path.iterdir()
    } - published_names
    assert other_names == {".published", "mine_nj.csv", "nj_final_2.xlsx.superseded"}
    assert (tmp_path / "mine_nj.csv").read_text() == "address\nNJ 07001\n"


def test_interrupted_publish_leaves_folder_unchanged(
    spark, tiny_site, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    (tmp_path / "alpha_nj.csv").write_text("earlier")
    monkeypatch.setattr(reports, "stage_workbooks", simulate_crash)
    with pytest.raises(SimulatedCrash):
        reports.results_folder_publish(spark, tiny_site, output=str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]


def test_business_is_marked_gone_only_when_missing_from_harvested_city(
    spark, at_both_sizes
):
    city_by_week = {
        "stays": "a.aaaa",
        "returns": "a...a.",
        "moves": "a.b...",
        "skipped": "aca.aa",
    }
    observations = [
        dict(
            profile_url=name, search_city=city, harvested_at=timestamp_at(7 * 24 * week)
        )
        for name, cities in city_by_week.items()
        for week, city in enumerate(cities)
        if city != "."
    ]
    listings_df = make_df(
        spark,
        "listings",
        [listing(n, **fields) for n, fields in enumerate(observations)],
    )
    changes = collect_sorted_tuples(
        compute_weekly_changes(listings_df), "profile_url", "week_start", "change"
    )
    assert [
        (name, (day - timestamp_at().date()).days // 7, change)
        for name, day, change in changes
    ] == [
        ("moves", 0, "new"),
        ("returns", 0, "new"),
        ("returns", 2, "gone"),
        ("returns", 4, "back"),
        ("returns", 5, "gone"),
        ("skipped", 0, "new"),
        ("skipped", 3, "gone"),
        ("skipped", 4, "back"),
        ("stays", 0, "new"),
    ]
