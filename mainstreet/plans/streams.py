"""Jobs that backfill the live tables of ``mainstreet.streaming`` from stored data.

Each job replays a table into an inbox directory in several ``batches``, in arrival order, and
restarts the stream from its checkpoint for every batch. The same streams run on a live inbox with
``LiveTable.start``. A job's inbox, checkpoint and tables are stored under ``<output>/<job name>``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from mainstreet import storage
from mainstreet.fields import FIELDS, PLACE_FIELDS
from mainstreet.plans.city_files import load_archived_results
from mainstreet.runtime import (
    LISTING_TASKS_SETTING,
    resolve_output_folder,
    session_settings,
    repartition_small_input,
    task_count,
)
from mainstreet.sources import dimensions
from mainstreet.sources.city_files import name_patterns, watch_city_files
from mainstreet.sources.files import copy_hidden_files, unpack
from mainstreet.sources.tables import load
from mainstreet.streaming import cards, fetches, listings
from mainstreet.streaming.live import LiveTable, read_parquet_stream
from mainstreet.streaming.replay import split_into_batches

__all__ = [
    "stream_first_sightings",
    "stream_search_sessions",
    "stream_card_fetch_match",
    "stream_profile_records",
    "stream_website_emails",
    "stream_fetch_health",
    "stream_shared_addresses",
    "stream_city_files",
]

BATCHES = 3

_DELIVERED = "_DELIVERED"
# The column that defines each table's arrival order.
_ARRIVAL_COLUMNS = {
    "search_cards": "logged_at",
    "listings": "loaded_at",
    "directory_pages": "fetch_id",
    "website_pages": "fetch_id",
}


def stream_first_sightings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each state's visited set as cards arrive, keeping the earliest card per profile."""
    folder = f"{resolve_output_folder(spark, output)}/stream_first_sightings"
    return _backfill(
        spark, data_dir, ["search_cards"], cards.visited_set, folder, batches
    )


def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each city's search cards to reveal stalls and restarts."""
    folder = f"{resolve_output_folder(spark, output)}/stream_search_sessions"
    job = partial(cards.search_sessions, gap_minutes=gap_minutes)
    return _backfill(spark, data_dir, ["search_cards"], job, folder, batches)


def stream_card_fetch_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
    within_hours: float = 24,
) -> DataFrame:
    """Match search cards to fetches to find profiles that were not loaded in time."""
    folder = f"{resolve_output_folder(spark, output)}/stream_card_fetch_match"
    job = partial(cards.card_fetch_matches, within_hours=within_hours)
    return _backfill(
        spark, data_dir, ["search_cards", "directory_pages"], job, folder, batches
    )


def stream_profile_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Parse profile pages as they are fetched, keeping the latest record per profile."""
    folder = f"{resolve_output_folder(spark, output)}/stream_profile_records"
    job = fetches.profile_records
    return _backfill(spark, data_dir, ["directory_pages"], job, folder, batches).drop(
        "fetched_at"
    )


def stream_website_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Extract each website's email addresses as its pages are fetched."""
    folder = f"{resolve_output_folder(spark, output)}/stream_website_emails"
    return _backfill(
        spark, data_dir, ["website_pages"], fetches.website_emails, folder, batches
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor a running harvest with hourly fetch, failure and timeout counts per page type."""
    folder = f"{resolve_output_folder(spark, output)}/stream_fetch_health"
    return _backfill(
        spark, data_dir, ["directory_pages"], fetches.hourly_health, folder, batches
    )


def stream_shared_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit a persistent alert as soon as a second business appears at the same address."""
    folder = f"{resolve_output_folder(spark, output)}/stream_shared_addresses"
    return _backfill(
        spark, data_dir, ["listings"], listings.shared_addresses, folder, batches
    )


def stream_city_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
    city_folder: str | None = None,
) -> DataFrame:
    """Clean city CSV files as a harvest writes them, and enrich them with city and county.

    With ``city_folder``, each run processes only the new files in that folder. Otherwise, the
    ``city_files`` archive table is unpacked in order of modification time.
    """
    folder = f"{resolve_output_folder(spark, output)}/stream_city_files"
    inbox = city_folder or f"{folder}/inbox"
    copies_dir = f"{folder}/hidden_files"
    states = dimensions.list_states(spark, data_dir)
    file_stream = watch_city_files(spark, inbox, states, copies_dir)
    live_table = listings.clean_records(
        file_stream, inbox, load(spark, data_dir, "zip_places"), folder
    )

    def process_new_files() -> None:
        copy_hidden_files(spark, inbox, name_patterns(states), copies_dir)
        live_table.catch_up()

    with session_settings(
        spark, {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    ):
        if city_folder:
            process_new_files()
        else:
            for batch_df in split_into_batches(
                load_archived_results(spark, data_dir), "modified_at", batches
            ):
                unpack(batch_df, "file_name", inbox)
                process_new_files()
    return live_table.read().select(
        "state", "file_name", "row_pos", *FIELDS, *PLACE_FIELDS
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    job: Callable[..., LiveTable],
    folder: str,
    batches: int,
) -> DataFrame:
    """Replay the stored ``tables`` through ``job``, which takes one stream per table and a folder.

    Batch paths include the table's fingerprint and the batch index, so a rerun skips batches that
    were already written.
    """
    source_dfs = {table: load(spark, data_dir, table) for table in tables}
    batches_by_table = {
        table: split_into_batches(source_dfs[table], _ARRIVAL_COLUMNS[table], batches)
        for table in tables
    }
    fingerprints = {table: _fingerprint_log(df) for table, df in source_dfs.items()}
    live_table = job(
        *(
            read_parquet_stream(spark, f"{folder}/inbox/{table}", table)
            for table in tables
        ),
        folder,
    )
    # A stream keeps one state store per shuffle partition, and Spark cannot coalesce those.
    num_partitions = max(map(task_count, source_dfs.values()))
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        for batch_index in range(batches):
            for table, batch_dfs in batches_by_table.items():
                batch_path = f"{folder}/inbox/{table}/{fingerprints[table]}-{batch_index}-of-{batches}"
                if not storage.is_file(f"{batch_path}/{_DELIVERED}"):
                    repartition_small_input(
                        batch_dfs[batch_index], _ARRIVAL_COLUMNS[table]
                    ).write.mode("append").parquet(batch_path)
                    with storage.create(f"{batch_path}/{_DELIVERED}"):
                        pass
            live_table.catch_up()
    return live_table.read()


def _fingerprint_log(rows: DataFrame) -> str:
    """Hash a log table's row count and IDs (its first column) to detect added or removed rows."""
    checksum = F.sum(xxhash64(rows.columns[0]).cast("decimal(38, 0)"))
    return rows.agg(F.hex(xxhash64(count("*"), checksum))).first()[0]
