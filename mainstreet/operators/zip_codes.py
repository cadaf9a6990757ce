"""Build and refresh the lookup table that maps each state's ZIP codes to a city and county."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    get,
    least,
    lit,
    posexplode,
    when,
)

from mainstreet.fields import PLACE_FIELDS
from mainstreet.functions import pages, urls
from mainstreet.operators.pages import current_pages

# CSS selector for the table rows of a ZIP list page, and the number of header rows to skip.
ROW_SELECTOR = "table.inner_table > tbody > tr"
HEADING_ROWS = 2


def parse_zip_pages(
    state_codes: DataFrame, fetches: DataFrame, zip_root: str
) -> DataFrame:
    """Parse each state's ZIP list page into rows of text, without deduplication or validation."""
    state_urls = state_codes.select(
        "state", urls.build_zip_page_url(zip_root, "state_name").alias("url")
    )
    return (
        current_pages(
            fetches,
            state_urls.select("url"),
            rows=pages.extract_table_rows("html", ROW_SELECTOR),
        )
        .join(state_urls, "url")
        .select("state", posexplode("rows").alias("row_pos", "cells"))
        .filter(col("row_pos") >= HEADING_ROWS)
        .select(
            "state",
            "row_pos",
            *(get("cells", i).alias(name) for i, name in enumerate(PLACE_FIELDS))
        )
    )


def find_states_without_rows(state_codes: DataFrame, places: DataFrame) -> DataFrame:
    return state_codes.join(places.select("state").distinct(), "state", "left_anti")


def union_stored_and_fetched(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Union the stored rows that have a ZIP code with the fetched rows that have a five-digit one.

    ``is_new`` flags fetched rows, and ``is_refreshed`` flags states with any valid fetched row.
    """
    columns = ["state", *PLACE_FIELDS]
    valid_stored = stored.filter(col("zip_code").isNotNull()).select(*columns)
    valid_fetched = fetched.filter(col("zip_code").rlike(r"\A[0-9]{5}\z")).select(
        *columns
    )
    refreshed_states = valid_fetched.select(
        "state", lit(True).alias("is_refreshed")
    ).distinct()
    return (
        valid_stored.withColumn("is_new", lit(False))
        .union(valid_fetched.withColumn("is_new", lit(True)))
        .join(refreshed_states, "state", "left")
        .fillna({"is_refreshed": False})
    )


def build_refreshed_table(combined: DataFrame) -> DataFrame:
    """Keep each state's fetched rows from ``union_stored_and_fetched``, or stored rows if none."""
    return combined.filter(col("is_new") == col("is_refreshed")).select(
        "state", *PLACE_FIELDS
    )


def diff_zip_codes(combined: DataFrame) -> DataFrame:
    """Classify the change per state and ZIP code in the output of ``union_stored_and_fetched``."""
    group_keys = ["state", "zip_code", "is_refreshed"]
    old_count = col("old_rows")
    new_count = col("new_rows")
    action = (
        when(~col("is_refreshed"), "kept")
        .when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(col("same_places"), "same")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*group_keys, "city", "county")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy(*group_keys)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            every(least("old", "new") > 0).alias("same_places"),
        )
        .select("state", "zip_code", "old_rows", "new_rows", action.alias("action"))
    )
