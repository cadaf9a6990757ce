"""Jobs that run data quality checks on listings and the state report."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.operators import cleanup, opening_hours, quality, sketches
from mainstreet.operators.ordering import order_within_groups
from mainstreet.sources.tables import load

__all__ = [
    "zip_audit",
    "missing_zip_count",
    "cleanup_funnel",
    "address_counts",
    "duplicate_rows",
    "address_variants",
    "address_parts",
    "opening_hours_schedule",
    "field_completeness",
    "state_row_index",
    "approx_heavy_contacts",
]


def zip_audit(spark: SparkSession, data_dir: str, *, prefix: str = "9") -> DataFrame:
    """Find usable listings whose ZIP is missing, is a ZIP+4, or does not start with ``prefix``."""
    return quality.zip_audit(load(spark, data_dir, "listings"), prefix)


def missing_zip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable listings per state whose address does not end in a ZIP code."""
    return quality.summarize_missing_zips(load(spark, data_dir, "listings"))


def cleanup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings remaining per state after each cleanup step."""
    return cleanup.compute_funnel_counts(*_load_listings_and_places(spark, data_dir))


def address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's addresses by report row count."""
    return quality.address_counts(
        cleanup.located(*_load_listings_and_places(spark, data_dir))
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows with duplicate addresses, with each group's size and first listing."""
    return quality.duplicate_rows(
        cleanup.located(*_load_listings_and_places(spark, data_dir))
    )


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate addresses left unflagged due to case, whitespace or punctuation differences."""
    return quality.address_variants(load(spark, data_dir, "listings"))


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse addresses into street, town, state and ZIP, looking up the town in the ZIP table."""
    return quality.address_parts(*_load_listings_and_places(spark, data_dir))


def opening_hours_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text business hours into opening and closing times per weekday."""
    return opening_hours.build_schedule(load(spark, data_dir, "listings"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each of the eight fields per state."""
    return quality.field_completeness(load(spark, data_dir, "listings"))


def state_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to each state's listings in file order."""
    ordered = order_within_groups(
        load(spark, data_dir, "listings"), ["state"], ["source_file", "row_pos"]
    )
    return ordered.number("row_index").select("listing_id", "state", "row_index")


def approx_heavy_contacts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter addresses, phones and websites, e.g. mail drops, call centres and chains."""
    fields = ["address", "phone_number", "external_link"]
    return sketches.find_heavy_hitters(
        load(spark, data_dir, "listings"), fields, min_share
    )


def _load_listings_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "listings"), load(spark, data_dir, "zip_places")
