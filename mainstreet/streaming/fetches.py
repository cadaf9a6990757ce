"""Live tables built from the streams of fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from mainstreet.fields import DETAIL_CLASSES
from mainstreet.functions.pages import Selectors, profile_parts
from mainstreet.operators.directory import record_columns
from mainstreet.operators.pages import FETCH_ORDER, landing_url, filter_with_html
from mainstreet.operators.skew import last_per_key
from mainstreet.operators.websites import extract_email_sightings
from mainstreet.sources.commits import MergeTable
from mainstreet.streaming.live import LiveTable, make_upsert_merge, deduplicate_stream


def profile_records(
    fetches: DataFrame, folder: str, selectors: Selectors | None = None
) -> LiveTable:
    """Track the business record from each profile's latest page, regardless of arrival order."""
    parts = profile_parts("html", landing_url(), selectors or Selectors())
    records = (
        filter_with_html(fetches.filter(col("kind") == "profile"))
        .withColumn("parts", parts)
        .select(col("url").alias("profile_url"), *FETCH_ORDER, "parts.*")
        .withColumns(record_columns())
        .select(
            "profile_url",
            *FETCH_ORDER,
            "has_details",
            *DETAIL_CLASSES,
            "additional_info",
        )
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(df, ["profile_url"], FETCH_ORDER)

    table = MergeTable(fetches.sparkSession, f"{folder}/records", get_latest_records)
    return LiveTable(records, folder, table, condense=get_latest_records)


def website_emails(fetches: DataFrame, folder: str) -> LiveTable:
    """Track every email address found on each host, with first-seen and last-seen timestamps."""
    seen_at = col("fetched_at")
    sightings = extract_email_sightings(fetches).select(
        "host", "email", seen_at.alias("first_seen_at"), seen_at.alias("last_seen_at")
    )

    def merge_time_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy("host", "email").agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )

    table = MergeTable(fetches.sparkSession, f"{folder}/emails", merge_time_ranges)
    return LiveTable(sightings, folder, table, condense=merge_time_ranges)


def hourly_health(
    fetches: DataFrame, folder: str, max_delay: str | None = None
) -> LiveTable:
    """Count deduplicated fetches, failures and timeouts per UTC hour and page kind."""
    key = ["hour_start", "kind"]
    failed = col("html").isNull().alias("failed")
    outcomes = fetches.select(
        "fetch_id", "fetched_at", "kind", "status", "elapsed_ms", failed
    )
    hourly_metrics = (
        deduplicate_stream(outcomes, "fetch_id", "fetched_at", max_delay)
        .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"), "kind")
        .agg(
            count("*").alias("fetches"),
            count_if("failed").alias("failures"),
            count_if(col("status").isNull()).alias("timeouts"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    table = MergeTable(fetches.sparkSession, f"{folder}/hours", make_upsert_merge(key))
    return LiveTable(hourly_metrics, folder, table)
