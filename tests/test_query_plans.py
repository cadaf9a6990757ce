"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import re

import pytest

from mainstreet.functions.pages import body_text
from mainstreet.operators import cleanup, websites
from mainstreet.operators.pages import current_pages
from mainstreet.operators.stores import ListingStore, PageStore
from mainstreet.plans import extraction, quality, streams, upkeep
from mainstreet.runtime import session_settings
from mainstreet.sources import files
from mainstreet.sources.commits import MergeTable
from mainstreet.sources.tables import load
from tests.helpers import make_fetch, get_executed_plan, make_df, collect_sorted_tuples


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_report_scans_and_shuffles_wide_columns_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr("mainstreet.operators.ordering.is_small", lambda df: False)
    listings = load(spark, small_dir, "listings")
    places = load(spark, small_dir, "zip_places")
    plan = get_executed_plan(
        cleanup.report(listings, places.hint("broadcast"), ["listing_id"])
    )
    assert (
        sum("additional_info" in columns for columns in get_scanned_columns(plan)) == 1
    )
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|Python|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job", [extraction.profile_fields, extraction.city_links, extraction.shared_emails]
)
def test_pages_are_parsed_once_and_before_any_shuffle(
    spark, small_dir, job, monkeypatch
):
    monkeypatch.setattr("mainstreet.runtime._MOST_FOR_ONE_TASK", 0)
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.partition("ArrowEvalPython")[2]


def test_streamed_pages_are_parsed_once(spark, small_dir):
    plan = get_executed_plan(
        websites.extract_email_sightings(load(spark, small_dir, "website_pages"))
    )
    assert plan.count("ArrowEvalPython") == 1


def test_page_kind_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(kind,home)" in get_executed_plan(
        extraction.city_links(spark, small_dir)
    )


def test_zip_audit_prunes_columns_and_matches_each_zip_once(spark, small_dir):
    plan = get_executed_plan(quality.zip_audit(spark, small_dir))
    (columns,) = get_scanned_columns(plan)
    assert columns == {
        "listing_id",
        "state",
        "business_name",
        "address",
        "phone_number",
    }
    assert sum("regexp" in line for line in plan.splitlines()) <= 2


def test_listing_store_prunes_partitions_by_state(spark, small_dir, tmp_path):
    store = ListingStore(spark, str(tmp_path))
    store.merge(load(spark, small_dir, "listings"))
    assert re.search(
        r"PartitionFilters: \[[^]]*nj",
        get_executed_plan(store.read().filter("state = 'nj'")),
    )


def test_page_store_prunes_unused_html_column(spark, small_dir, tmp_path):
    store = PageStore(spark, str(tmp_path))
    store.merge(load(spark, small_dir, "website_pages"))
    (columns,) = get_scanned_columns(get_executed_plan(store.read().drop("html")))
    assert "html" not in columns


def get_arrow_eval_python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ArrowEvalPython \[(.*)", plan)


@pytest.mark.parametrize(
    "job", [extraction.harvest_emails, extraction.site_email_crawl]
)
def test_website_pages_are_parsed_once_per_scan(
    spark, small_dir, job, monkeypatch, at_both_sizes
):
    scans = []

    def spy_current_pages(*args, **kwargs):
        scans.append(current_pages(*args, **kwargs))
        return scans[-1]

    monkeypatch.setattr(websites, "current_pages", spy_current_pages)
    job(spark, small_dir)
    assert scans
    for scan in scans:
        (node,) = get_arrow_eval_python_nodes(scan)
        assert node.count("html#") == 1


@pytest.mark.parametrize("most_broadcast", [10, 1])
def test_only_requested_pages_are_parsed(
    spark, monkeypatch, as_if_large, most_broadcast
):
    monkeypatch.setattr("mainstreet.operators.pages.MAX_BROADCAST_URLS", most_broadcast)
    fetches = make_df(
        spark, "website_pages", [make_fetch(1, url, "<body>") for url in "abcd"]
    )
    requested_urls = make_df(spark, "url string", [("a",), ("c",), ("c",), (None,)])
    result = current_pages(fetches, requested_urls, text=body_text("html"))
    assert collect_sorted_tuples(result, "url") == [("a",), ("c",)]
    assert "LeftSemi" in get_executed_plan(result).partition("ArrowEvalPython")[2]


@pytest.mark.parametrize(
    "job, column",
    [
        (streams.stream_shared_addresses, "key_bucket"),
        (streams.stream_search_sessions, "key_bucket"),
        (streams.stream_card_fetch_match, "day"),
        (upkeep.page_store_upsert, "key_bucket"),
    ],
)
def test_batch_prunes_history_partitions(spark, small_dir, monkeypatch, job, column):
    original_add, filters = MergeTable.add, []

    def spy_add(table, rows, batch):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        # Skip single-path scans, which read the incoming batch rather than the history.
        filters.extend(
            re.findall(r"\([2-9] paths\).*PartitionFilters: \[([^]]*)", plan)
        )
        original_add(table, rows, batch)

    monkeypatch.setattr(MergeTable, "add", spy_add)
    job(spark, small_dir, batches=3)
    assert filters and all(column in predicate for predicate in filters)


def test_moving_files_from_large_directory_uses_one_worker_per_task(
    spark, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(files, "MAX_DIRECT_LISTING", 1)
    monkeypatch.setattr(
        files, "run_for_effect", lambda df: plans.append(get_executed_plan(df))
    )
    (source := tmp_path / "from").mkdir()
    for name in "abc":
        (source / name).touch()
    source_files = files.list_files(spark, str(source))
    moves = source_files.selectExpr("file_path", "file_path as named")
    files.move_files(moves, f"file:{source}", f"file:{tmp_path}/to")
    assert sorted(file.name for file in tmp_path.glob("to/*")) == ["a", "b", "c"]
    assert [plan.count("MapInArrow") for plan in plans] == [1]
