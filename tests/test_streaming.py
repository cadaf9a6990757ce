"""Tests for streaming tables with late data, duplicate rows and mid-batch failures."""

import os

import pytest

from mainstreet.plans.city_files import city_file_scan
from mainstreet.plans.streams import stream_city_files, stream_first_sightings
from mainstreet.sources.commits import MergeTable
from mainstreet.streaming import cards, fetches, listings
from mainstreet.streaming.live import read_parquet_stream
from tests.helpers import (
    timestamp_at,
    make_card,
    make_fetch,
    make_df,
    listing,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)


class ParquetStreamSource:
    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = str(base_dir / table_name)
        self.table = table_name
        self.stream = read_parquet_stream(spark, self.folder, table_name)

    def deliver(self, *rows):
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: ParquetStreamSource(spark, tmp_path, table_name)


def catch_up_with_restart(live_table, table_name: str) -> None:
    with stopped_before_commit(table_name):
        live_table.catch_up()
    live_table.catch_up()


def test_late_card_with_earlier_event_time_replaces_first_seen(inbox, tmp_path):
    source = inbox("search_cards")
    live_table = cards.visited_set(source.stream, str(tmp_path))
    query = live_table.start(processingTime="0 seconds")
    source.deliver(make_card(1, "a", 900), make_card(2, "b", 900), make_card(3, None))
    query.processAllAvailable()
    query.stop()
    source.deliver(make_card(4, "a", 1), make_card(2, "b", 900), make_card(5, "b", 900))
    catch_up_with_restart(live_table, "visited")
    assert collect_sorted_tuples(live_table.read(), "profile_url", "card_id") == [
        ("a", 4),
        ("b", 2),
    ]


def test_late_card_merges_two_sessions(inbox, tmp_path):
    source = inbox("search_cards")
    live_table = cards.search_sessions(source.stream, str(tmp_path), gap_minutes=30)
    source.deliver(
        make_card(1, "a", 0), make_card(2, None, 1), make_card(3, "a", 1.5000001)
    )
    live_table.catch_up()
    assert live_table.read().count() == 3
    source.deliver(make_card(4, "a", 0.5, industry_pos=7), make_card(1, "a", 0))
    catch_up_with_restart(live_table, "sessions")
    assert collect_sorted_tuples(
        live_table.read(), "started_at", "ended_at", "cards", "last_industry_pos"
    ) == [
        (timestamp_at(0), timestamp_at(1), 3, 7),
        (timestamp_at(1.5000001), timestamp_at(1.5000001), 1, 0),
    ]


def test_cards_and_fetches_match_regardless_of_arrival_order(inbox, tmp_path):
    card_source = inbox("search_cards")
    fetch_source = inbox("directory_pages")
    live_table = cards.card_fetch_matches(
        card_source.stream, fetch_source.stream, str(tmp_path), within_hours=24
    )
    card_source.deliver(
        make_card(1, "a", 0), make_card(2, "a", 100), make_card(3, "b", 0)
    )
    fetch_source.deliver(
        make_fetch(10, "a", "", 20),
        make_fetch(11, "c", "", 74),
        make_fetch(12, "b", "", 24.001),
    )
    live_table.catch_up()
    card_source.deliver(make_card(4, "c", 50), make_card(1, "a", 0))
    fetch_source.deliver(
        make_fetch(14, "a", "", 0),
        make_fetch(13, "a", "", 0),
        make_fetch(15, "b", None, 1),
    )
    catch_up_with_restart(live_table, "matches")
    assert collect_sorted_tuples(live_table.read(), "card_id", "fetch_id") == [
        (1, 13),
        (2, None),
        (3, None),
        (4, 11),
    ]


def test_fetch_is_counted_once_in_its_event_time_hour(inbox, tmp_path):
    source = inbox("directory_pages")
    live_table = fetches.hourly_health(source.stream, str(tmp_path))
    first_fetch = make_fetch(1, "a", "", 0.5, kind="home", status=200, elapsed_ms=7)
    source.deliver(first_fetch, make_fetch(2, "a", None, 900, kind="home", status=500))
    live_table.catch_up()
    source.deliver(first_fetch, make_fetch(3, "a", None, 0.99, kind="home"))
    catch_up_with_restart(live_table, "hours")
    assert collect_sorted_tuples(live_table.read()) == [
        (timestamp_at(0), "home", 2, 1, 1, 7),
        (timestamp_at(900), "home", 1, 1, 0, None),
    ]


def test_watermark_drops_late_rows_and_keeps_finalized_hours(inbox, tmp_path):
    source = inbox("directory_pages")
    live_table = fetches.hourly_health(source.stream, str(tmp_path), max_delay="1 day")
    for hours_by_id in ({1: 0, 2: 900}, {3: 0, 4: 899}):
        source.deliver(
            *(
                make_fetch(n, "a", "", hours, kind="home")
                for n, hours in hours_by_id.items()
            )
        )
        live_table.catch_up()
    counts = dict(collect_sorted_tuples(live_table.read(), "hour_start", "fetches"))
    assert counts == {timestamp_at(0): 1, timestamp_at(899): 1, timestamp_at(900): 1}


def test_profile_record_uses_latest_page(inbox, tmp_path):
    source = inbox("directory_pages")
    live_table = fetches.profile_records(source.stream, str(tmp_path))
    profile_html = '<div class="business-details"><p class="business-name">Shop'
    source.deliver(
        make_fetch(1, "a", profile_html, 5, kind="profile"),
        make_fetch(2, "b", profile_html, 5, kind="profile"),
    )
    live_table.catch_up()
    source.deliver(
        make_fetch(3, "a", "", 6, kind="profile"),
        make_fetch(4, "b", "", 4, kind="profile"),
    )
    catch_up_with_restart(live_table, "records")
    assert collect_sorted_tuples(live_table.read(), "fetch_id", "business_name") == [
        (2, "Shop"),
        (3, None),
    ]


def test_emails_accumulate_per_host(inbox, tmp_path):
    source = inbox("website_pages")
    live_table = fetches.website_emails(source.stream, str(tmp_path))
    source.deliver(
        make_fetch(1, "http://www.a.example/", "<body>x@a.example y@a.example", 5)
    )
    live_table.catch_up()
    source.deliver(
        make_fetch(
            2, "redirected", "<body>x@a.example", 1, final_url="http://a.example"
        )
    )
    catch_up_with_restart(live_table, "emails")
    assert collect_sorted_tuples(live_table.read()) == [
        ("a.example", "x@a.example", timestamp_at(1), timestamp_at(5)),
        ("a.example", "y@a.example", timestamp_at(5), timestamp_at(5)),
    ]


def test_shared_address_alert_requires_two_distinct_businesses(inbox, tmp_path):
    def make_listing(listing_id: int, url: str, hours: int) -> dict:
        return listing(
            listing_id,
            address="1 Elm",
            profile_url=url,
            harvested_at=timestamp_at(hours),
        )

    source = inbox("listings")
    live_table = listings.shared_addresses(source.stream, str(tmp_path))
    source.deliver(make_listing(1, "a", 3), make_listing(2, "a", 4))
    live_table.catch_up()
    assert live_table.read().isEmpty()
    source.deliver(make_listing(3, "b", 9))
    live_table.catch_up()
    assert collect_sorted_tuples(live_table.read(), "businesses", "shared_since") == [
        (2, timestamp_at(9))
    ]
    source.deliver(make_listing(4, "c", 1))
    catch_up_with_restart(live_table, "alerts")
    assert collect_sorted_tuples(live_table.read(), "businesses", "shared_since") == [
        (3, timestamp_at(3))
    ]


def test_city_files_are_ingested_exactly_once_regardless_of_age_or_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("mainstreet.sources.city_files.PIECE_BYTES", 40)
    run_dir = write_tables(tmp_path, zip_places=[("nj", "07001", "Town", "County")])
    (city_dir := tmp_path / "results").mkdir()
    options = {"output": run_dir, "city_folder": str(city_dir)}
    (city_dir / "a_nj.csv").write_text("business name,address\nFirst,NJ 07001\n")
    stream_city_files(spark, run_dir, **options)

    (city_dir / "b_nj.csv").write_text(
        "address,business name\nNJ 07001,Second\n1,2,3\n"
    )
    os.utime(city_dir / "b_nj.csv", (0, 1))
    with stopped_before_commit("cleaned"):
        stream_city_files(spark, run_dir, **options)
    result = stream_city_files(spark, run_dir, **options)
    assert collect_sorted_tuples(result, "business_name", "city") == [
        ("First", "Town"),
        ("Second", "Town"),
    ]
    quarantine = MergeTable(spark, f"{run_dir}/stream_city_files/quarantine").read()
    assert collect_sorted_tuples(quarantine, "file_name", "row_pos") == [
        ("b_nj.csv", 1)
    ]


def test_stream_reads_same_files_as_batch_scan(spark, tmp_path):
    run_dir = write_tables(tmp_path, zip_places=[("nj", "07001", "Town", "County")])
    (city_dir := tmp_path / "results").mkdir()
    options = {"output": run_dir, "city_folder": str(city_dir)}
    for names in (["_x_nj.csv", "a_nj.csv"], [".y_nj.csv"]):
        for name in names:
            (city_dir / name).write_text("business name,address\nShop,NJ 07001\n")
        streamed = stream_city_files(spark, run_dir, **options)
    scanned = collect_sorted_tuples(
        city_file_scan(spark, run_dir, **options), "file_name"
    )
    assert collect_sorted_tuples(streamed, "file_name") == scanned and len(scanned) == 3


def test_rerun_replays_source_table_only_if_changed(spark, tmp_path):
    inbox_row_counts = []
    for count in (9, 9, 10):
        run_dir = write_tables(
            tmp_path, search_cards=[make_card(n, f"p{n}", n) for n in range(count)]
        )
        assert (
            stream_first_sightings(spark, run_dir, output=run_dir, batches=2).count()
            == count
        )
        inbox_dir = f"{run_dir}/stream_first_sightings/inbox"
        inbox_row_counts.append(
            spark.read.parquet(inbox_dir, recursiveFileLookup=True).count()
        )
    assert inbox_row_counts == [9, 9, 19]
