"""Tables updated incrementally, one batch at a time: pages, current listings and the report."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from mainstreet.fields import FIELDS
from mainstreet.functions.times import parse_iso_timestamp, utc_week
from mainstreet.operators import businesses, cleanup, pages
from mainstreet.runtime import run_concurrently, materialize
from mainstreet.sources.commits import MergeTable, SnapshotTable
from mainstreet.sources.tables import SCHEMAS


class PageStore:
    """Stores one row per URL, with its latest page and the status of its latest fetch attempt."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergeTable(spark, folder, pages.merge_store_entries, key=["url"])

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, fetches: DataFrame) -> None:
        """Upsert ``fetches`` by URL. Stored HTML is neither read nor rewritten."""
        entries = pages.merge_store_entries(pages.to_page_store_rows(fetches))
        if self.table.exists():
            page_version = struct(*pages.FETCH_ORDER)
            existing = self.table.read(among=fetches.select("url"))
            stored_versions = existing.select("url", page_version, "last_attempt").toDF(
                "url", "page", "attempt"
            )
            is_newer = (page_version > col("page")) | (
                col("last_attempt") > col("attempt")
            )
            entries = (
                entries.join(stored_versions, "url", "left")
                .filter(col("attempt").isNull() | is_newer)
                .select(*entries.columns)
            )
        self.table.add(entries, f"fetches-{self.table.log.count()}")


class ListingStore:
    """Stores the latest usable record per state and profile, and the unusable listings."""

    def __init__(self, spark: SparkSession, folder: str):
        merge_func = businesses.merge_current_records
        self.current = MergeTable(
            spark, f"{folder}/current_listings", merge_func, ["state"]
        )
        self.unusable = MergeTable(spark, f"{folder}/unusable_listings")
        self._merged_ids = MergeTable(
            spark, f"{folder}/merged_ids", partition_by=["week"]
        )
        empty_listings = spark.createDataFrame([], SCHEMAS["listings"])
        self.current.create(businesses.to_current_records(empty_listings).schema)

    def read(self) -> DataFrame:
        return self.current.read()

    def merge(self, listings: DataFrame) -> None:
        """Merge ``listings`` as one batch per UTC week of ``loaded_at``, oldest first.

        A listing is skipped if its ``listing_id`` is in a committed batch for its week. Replays are
        therefore idempotent, and a partial week can be completed later, regardless of load order.
        """
        for (week_start,) in sorted(
            listings.select(utc_week("loaded_at")).distinct().collect()
        ):
            start, end = (
                parse_iso_timestamp(str(week_start + timedelta(days)))
                for days in (0, 7)
            )
            loaded_at = col("loaded_at")
            self._merge_week(
                listings.filter((start <= loaded_at) & (loaded_at < end)), week_start
            )

    def _merge_week(self, listings: DataFrame, week_start: date) -> None:
        """Merge one week. IDs are written first, but apply to a table only once it has the batch."""
        usable = self._unmerged(cleanup.usable(listings), self.current, week_start)
        unusable = self._unmerged(
            listings.filter(~cleanup.is_usable()), self.unusable, week_start
        )
        listing_ids = usable.select("listing_id").union(unusable.select("listing_id"))
        if _list_week_batches(self.current, week_start) and listing_ids.isEmpty():
            return
        batch_id = f"{week_start}_{self._merged_ids.log.count()}"
        self._merged_ids.add(
            listing_ids.withColumns({"batch": lit(batch_id), "week": lit(week_start)}),
            batch_id,
        )
        latest_records = businesses.merge_current_records(
            businesses.to_current_records(usable)
        )
        run_concurrently(
            listings.sparkSession,
            partial(self.current.add, latest_records, batch_id),
            partial(self.unusable.add, unusable, batch_id),
        )

    def _unmerged(
        self, listings: DataFrame, table: MergeTable, week_start: date
    ) -> DataFrame:
        if not (committed_batches := _list_week_batches(table, week_start)):
            return listings
        is_merged = (col("week") == week_start) & col("batch").isin(committed_batches)
        return listings.join(
            self._merged_ids.read().filter(is_merged), "listing_id", "left_anti"
        )


def _list_week_batches(table: MergeTable, week_start: date) -> list[str]:
    return [
        batch_id
        for batch_id in table.log.batches()
        if batch_id.startswith(f"{week_start}_")
    ]


class ReportStore:
    """Stores a report, partitioned by state, that can be refreshed with new listings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, folder, ["state"])

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self, listings: DataFrame, places: DataFrame) -> None:
        """Build the report from ``listings``, overwriting the partitions for their states."""
        self._write(self._located(listings, places), covers=listings)

    def refresh(self, listings: DataFrame, places: DataFrame) -> DataFrame:
        """Insert listings missing from the report and return changed rows with a ``change`` column.

        A new address shifts the rank of every later one, so each state partition with a new row
        is rewritten. Other partitions are untouched.
        """
        existing_ids = self.read().select("listing_id")
        new_rows = materialize(
            self._located(listings, places).join(
                existing_ids, "listing_id", "left_anti"
            )
        )
        previous_rows = self.table.read_partitions_of(new_rows)
        if not new_rows.isEmpty():
            self._write(previous_rows.select(*new_rows.columns).union(new_rows))
        previous_flags = previous_rows.select(
            "listing_id", col("is_duplicate").alias("was_duplicate")
        ).distinct()
        change_type = when(col("was_duplicate").isNull(), "added").otherwise("flagged")
        return (
            self.table.read_partitions_of(new_rows)
            .join(previous_flags, "listing_id", "left")
            .filter(~col("is_duplicate").eqNullSafe(col("was_duplicate")))
            .withColumn("change", change_type)
            .drop("was_duplicate")
        )

    @staticmethod
    def _located(listings: DataFrame, places: DataFrame) -> DataFrame:
        return cleanup.located(listings.select("listing_id", "state", *FIELDS), places)

    def _write(self, df: DataFrame, covers: DataFrame | None = None) -> None:
        report = cleanup.flag_shared_addresses(df, ["listing_id"])
        self.table.replace_partitions(
            report.sortWithinPartitions("state", "address"), covers
        )
