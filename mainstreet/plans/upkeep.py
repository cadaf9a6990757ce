"""Jobs that keep stored tables up to date between harvests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mainstreet.functions.times import parse_iso_timestamp
from mainstreet.operators import businesses, turnover, zip_codes
from mainstreet.operators.stores import ListingStore, PageStore, ReportStore
from mainstreet.plans.defaults import LATEST_WEEK, ZIP_ROOT
from mainstreet.runtime import materialize, resolve_output_folder
from mainstreet.sources import dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.tables import load
from mainstreet.streaming.replay import split_into_batches

__all__ = [
    "page_store_upsert",
    "listing_upsert",
    "listing_history",
    "harvest_turnover",
    "zip_dimension_merge",
    "report_incremental_refresh",
]


def page_store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert website fetches into ``<output>/page_store`` in batches, keeping one row per URL.

    A failed fetch or a late-arriving older fetch never overwrites a newer page.
    """
    store = PageStore(spark, f"{resolve_output_folder(spark, output)}/page_store")
    for batch_df in split_into_batches(
        load(spark, data_dir, "website_pages"), "fetch_id", batches
    ):
        store.merge(batch_df)
    return store.read().drop("html", "last_attempt")


def listing_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each week's loaded listings, keeping the latest valid record per state and profile.

    The target table is ``<output>/current_listings``, and unusable rows are quarantined in
    ``<output>/unusable_listings``. A rerun merges only new listings.
    """
    store = ListingStore(spark, resolve_output_folder(spark, output))
    store.merge(load(spark, data_dir, "listings"))
    return store.read()


def listing_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the dated version history of each business's name, address, phone and website.

    The result is also written to ``<output>/listing_history``.
    """
    history_df = businesses.build_version_history(load(spark, data_dir, "listings"))
    return save(history_df, f"{resolve_output_folder(spark, output)}/listing_history")


def harvest_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly harvests to find new, churned and returning businesses.

    A business does not count as churned if its city was skipped that week or if it appears under
    another city in the same state. Weeks start on Monday (UTC). Unusable listings are included.
    """
    return turnover.compute_weekly_changes(load(spark, data_dir, "listings"))


def zip_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    zip_root: str = ZIP_ROOT,
) -> DataFrame:
    """Refresh the ZIP dimension table from the fetched ZIP pages and return the changes.

    The refreshed table is written to ``<output>/refreshed_zip_places``. A state whose page is
    missing or has no ZIP codes keeps its existing rows.
    """
    state_codes = dimensions.state_codes(spark, data_dir)
    fetched_df = materialize(
        zip_codes.parse_zip_pages(
            state_codes, load(spark, data_dir, "zip_pages"), zip_root
        )
    )
    combined_df = zip_codes.union_stored_and_fetched(
        load(spark, data_dir, "zip_places"), fetched_df
    )
    save(
        zip_codes.build_refreshed_table(combined_df),
        f"{resolve_output_folder(spark, output)}/refreshed_zip_places",
    )
    return zip_codes.diff_zip_codes(combined_df)


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: str = LATEST_WEEK,
) -> DataFrame:
    """Add listings loaded at or after ``cutoff`` to the stored report and return the changes.

    If the report at ``<output>/maintained_report`` does not exist, it is first built from the
    earlier listings. A changed row is ``added``, or ``flagged`` if its address is now shared.
    """
    listings_df = load(spark, data_dir, "listings")
    places_df = load(spark, data_dir, "zip_places")
    is_before_cutoff = col("loaded_at") < parse_iso_timestamp(cutoff)
    store = ReportStore(
        spark, f"{resolve_output_folder(spark, output)}/maintained_report"
    )
    if not store.table.exists():
        store.build(listings_df.filter(is_before_cutoff), places_df)
    return store.refresh(listings_df.filter(~is_before_cutoff), places_df).select(
        "listing_id", "state", "address", "city", "county", "is_duplicate", "change"
    )
