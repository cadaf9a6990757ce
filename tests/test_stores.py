"""Tests for incremental tables: replays are idempotent and failures keep the last commit intact."""

import pytest
from pyspark.sql.functions import col

from mainstreet.operators.stores import ListingStore, PageStore, ReportStore
from mainstreet.plans import load_sql_statements
from mainstreet.plans.coverage import approx_profile_reach
from mainstreet.plans.upkeep import listing_upsert, zip_dimension_merge
from mainstreet.sources.commits import MergeTable, save
from mainstreet.streaming.live import make_upsert_merge
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_card,
    make_fetch,
    make_df,
    listing,
    run_sql,
    read_snapshot,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)


def test_save_supersedes_previous_snapshot_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    save(
        make_df(spark, "reason string, id int", [("a", 1), ("b", 2)]),
        str(tmp_path),
        "reason",
    )
    paths_before = set(tmp_path.rglob("*"))
    save(make_df(spark, "reason string, id int", [("b", 3)]), str(tmp_path), "reason")
    assert collect_sorted_tuples(read_snapshot(spark, tmp_path)) == [("b", 3)]
    assert paths_before < set(tmp_path.rglob("*"))


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    upsert_table = MergeTable(
        spark, str(tmp_path / "merged"), make_upsert_merge(["key"])
    )
    append_table = MergeTable(spark, str(tmp_path / "plain"), partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        upsert_table.read()
    added_rows, paths_by_batch = [], []
    for batch in range(7):
        added_rows += (rows := [(batch % 3, batch), (10 + batch, batch)])
        for table in (upsert_table, append_table, upsert_table):
            table.add(make_df(spark, "key int, value int", rows), f"batch/{batch}")
        paths_by_batch.append(upsert_table.log.head().paths)
    assert collect_sorted_tuples(upsert_table.read()) == sorted(
        dict(added_rows).items()
    )
    assert collect_sorted_tuples(append_table.read()) == sorted(added_rows)
    assert collect_sorted_tuples(upsert_table.last_batch()) == rows
    assert upsert_table.log.head().sizes == [4, 2, 1]
    assert (
        paths_by_batch[6][0] == paths_by_batch[4][0]
        and len(upsert_table.log.superseded()) == 8
    )


def test_page_store_keeps_latest_page_despite_late_or_failed_updates(spark, tmp_path):
    store = PageStore(spark, str(tmp_path))
    batches = [
        [
            make_fetch(1, "a", "new", 5, status=200),
            make_fetch(2, "b", None, 9, status=500),
        ],
        [
            make_fetch(3, "a", "late", 1, status=200),
            make_fetch(4, "b", "late", 1, status=200),
        ],
        [make_fetch(5, "a", None, 6), make_fetch(6, "c", None, status=404)],
    ]
    for rows in [*batches, batches[1]]:
        store.merge(make_df(spark, "website_pages", rows))
    assert store.table.last_batch().isEmpty()
    with stopped_before_commit(tmp_path.name):
        store.merge(make_df(spark, "website_pages", [make_fetch(7, "a", "lost", 99)]))
    assert collect_sorted_tuples(
        store.read(), "url", "fetch_id", "html", "last_status"
    ) == [
        ("a", 1, "new", None),
        ("b", 4, "late", 500),
        ("c", None, None, 404),
    ]


def test_listing_upsert_resumes_after_last_committed_week(spark, tmp_path):
    def make_harvested_listing(
        listing_id: int, week: int, hours: int, **overrides
    ) -> dict:
        timestamps = {
            "harvested_at": timestamp_at(hours),
            "loaded_at": timestamp_at(168 * week),
        }
        return listing(listing_id, profile_url="p", **timestamps, **overrides)

    rows = [
        make_harvested_listing(1, 0, 5),
        make_harvested_listing(2, 1, 9, address=None),
        make_harvested_listing(3, 1, 1),
    ]
    input_dir = write_tables(tmp_path / "in", listings=rows)
    with stopped_before_commit("current_listings", after=1):
        listing_upsert(spark, input_dir, output=str(tmp_path))
    store = ListingStore(spark, str(tmp_path))
    assert collect_sorted_tuples(store.read(), "listing_id", "harvests") == [(1, 1)]
    for _ in range(2):
        result = listing_upsert(spark, input_dir, output=str(tmp_path))
        assert collect_sorted_tuples(
            result, "listing_id", "first_harvested_at", "harvests"
        ) == [(1, timestamp_at(1), 2)]

    rows.append(make_harvested_listing(4, 1, 7) | {"loaded_at": timestamp_at(200)})
    listing_upsert(
        spark, write_tables(tmp_path / "later", listings=rows), output=str(tmp_path)
    )
    assert collect_sorted_tuples(store.read(), "listing_id", "harvests") == [(4, 3)]
    assert collect_sorted_tuples(store.unusable.read(), "listing_id") == [(2,)]


def test_incremental_report_refresh_matches_full_build(spark, small_dir, tmp_path):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    places = spark.read.parquet(f"{small_dir}/zip_places.parquet")
    is_new = (col("state") == "nj") & (col("listing_id") % 2 == 0)
    store = ReportStore(spark, str(tmp_path))
    store.build(listings.filter(~is_new), places)
    paths_before = store.table.log.head().paths

    assert not store.refresh(listings.filter(is_new), places).isEmpty()
    paths_after = store.table.log.head().paths
    assert [
        path.rpartition("/")[2] for path in paths_after if path not in paths_before
    ] == ["state=nj"]
    assert store.refresh(listings.filter(is_new), places).isEmpty()
    assert store.table.log.head().paths == paths_after
    expected = run_sql(load_sql_statements()["state_report"], small_dir).to_pylist()
    assert_same_rows(store.table.read(), expected)


def test_failed_zip_page_preserves_existing_state_rows(spark, tmp_path):
    html_template = (
        '<table class="inner_table"><tr><tr><tr><td>{}<td>New<td>County</table>'
    )
    pages = [
        make_fetch(
            1, "https://zips.example.org/New%20Jersey/", html_template.format("07002")
        ),
        make_fetch(2, "https://zips.example.org/New%20York/", None),
        make_fetch(
            3, "https://zips.example.org/Texas/", html_template.format("Advert")
        ),
    ]
    places = [(state, "07001", "Old", None) for state in ("nj", "ny", "tx")]
    for run in ("first", "second"):
        run_dir = write_tables(tmp_path / run, zip_pages=pages, zip_places=places)
        changes = zip_dimension_merge(spark, run_dir, output=run_dir)
        places = collect_sorted_tuples(
            read_snapshot(spark, f"{run_dir}/refreshed_zip_places")
        )
        assert places == [
            ("nj", "07002", "New", "County"),
            ("ny", "07001", "Old", None),
            ("tx", "07001", "Old", None),
        ]
    assert collect_sorted_tuples(changes, "state", "action") == [
        ("nj", "same"),
        ("ny", "kept"),
        ("tx", "kept"),
    ]


def test_incremental_listing_upsert_matches_single_run(spark, tmp_path):
    first_batch = [
        listing(1, loaded_at=timestamp_at(9)),
        listing(5, address=None, loaded_at=timestamp_at(9)),
    ]
    second_batch = [
        listing(2, loaded_at=timestamp_at(9)),
        listing(3),
        listing(4, profile_url="p1"),
    ]
    second_batch += [listing(6, address=None), first_batch[0]]
    for run, rows in enumerate([first_batch, second_batch]):
        input_dir = write_tables(tmp_path / str(run), listings=rows)
        incremental_df = listing_upsert(spark, input_dir, output=str(tmp_path))
    single_run_df = listing_upsert(
        spark, write_tables(tmp_path / "all", listings=first_batch + second_batch[:-1])
    )
    assert collect_sorted_tuples(incremental_df) == collect_sorted_tuples(single_run_df)
    assert collect_sorted_tuples(incremental_df, "listing_id", "harvests") == [
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    unusable = ListingStore(spark, str(tmp_path)).unusable.read()
    assert collect_sorted_tuples(unusable, "listing_id") == [(5,), (6,)]


def test_late_cards_update_stored_daily_reach(spark, tmp_path):
    batches = [
        [make_card(n, f"p{n}") for n in range(100)],
        [make_card(100, "late"), make_card(101, "new", 30)],
    ]
    for run, cards in enumerate([*batches, batches[1]]):
        input_dir = write_tables(tmp_path / str(run), search_cards=cards)
        reach = approx_profile_reach(spark, input_dir, output=str(tmp_path))
    assert collect_sorted_tuples(reach, "profiles_estimate") == [(102,)] * 3
