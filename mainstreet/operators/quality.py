"""Data quality checks for listings and addresses. These checks never remove rows from a report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    left,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_substr,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from mainstreet.fields import FIELDS
from mainstreet.functions.contacts import address_key
from mainstreet.functions.text import null_if_empty, trimmed
from mainstreet.operators.cleanup import ZIP_LENGTH, usable, with_zip
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import (
    with_pushdown_barrier,
    materialize,
    repartition_small_input,
)

_ADDRESS_KEY = ["state", "address"]
_MAX_SHUFFLED_VALUE_LENGTH = 64


def zip_audit(listings: DataFrame, prefix: str) -> DataFrame:
    """Return usable listings whose ZIP is not five characters starting with ``prefix``."""
    zip_code = col("zip_code")
    reason = (
        when(zip_code.isNull(), "missing")
        .when(length(zip_code) != ZIP_LENGTH, "length")
        .when(~zip_code.startswith(prefix), "prefix")
    )
    return (
        with_zip(usable(listings))
        .select("listing_id", *_ADDRESS_KEY, "zip_code", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def summarize_missing_zips(listings: DataFrame) -> DataFrame:
    row_count = count("*")
    missing_count = count_if(col("zip_code").isNull())
    return (
        with_zip(usable(listings))
        .groupBy("state")
        .agg(
            row_count.alias("usable_rows"),
            missing_count.alias("missing_zips"),
            (missing_count / row_count).alias("missing_share"),
        )
    )


def address_counts(report_rows: DataFrame) -> DataFrame:
    """Count rows and distinct profiles per address, ranked per state by descending row count."""
    counts = report_rows.groupBy(*_ADDRESS_KEY).agg(
        count("*").alias("row_count"), count_distinct("profile_url").alias("profiles")
    )
    sort_keys = [-col("row_count"), "address"]
    return order_within_groups(materialize(counts), ["state"], sort_keys).number(
        "count_rank", start=1
    )


def duplicate_rows(report_rows: DataFrame) -> DataFrame:
    """Return rows with a duplicate address, each with summary statistics for its group."""
    address_groups = report_rows.groupBy(*_ADDRESS_KEY).agg(
        count("*").alias("group_rows"),
        count_distinct("business_name").alias("group_names"),
        F.min("listing_id").alias("first_listing_id"),
    )
    duplicate_groups = address_groups.filter(col("group_rows") > 1)
    output_cols = [
        "listing_id",
        *_ADDRESS_KEY,
        "business_name",
        "phone_number",
        "city",
        "county",
    ]
    joined = salted_join(
        report_rows, duplicate_groups, _ADDRESS_KEY, salt_by=["listing_id"]
    )
    return joined.select(*output_cols, *duplicate_groups.columns[len(_ADDRESS_KEY) :])


def field_completeness(listings: DataFrame) -> DataFrame:
    """Compute total, populated and distinct value counts and maximum length per state and field."""
    value = col("value")
    is_populated = (trimmed(value) != "") & ~(
        (col("field") == "emails") & (value == "[]")
    )
    # Count long descriptions by their SHA-256 digest to avoid shuffling the full text.
    is_long = octet_length(value) >= _MAX_SHUFFLED_VALUE_LENGTH
    return (
        repartition_small_input(listings, "listing_id")
        .unpivot("state", FIELDS, "field", "value")
        .withColumn("value", when(is_populated, value))
        .groupBy("state", "field")
        .agg(
            count("*").alias("total_rows"),
            count(value).alias("filled_rows"),
            count_distinct(when(is_long, sha2(value, 256)).otherwise(value)).alias(
                "distinct_values"
            ),
            F.max(length(value)).alias("max_length"),
        )
    )


def address_variants(listings: DataFrame) -> DataFrame:
    """Return addresses that have multiple spellings, with the most frequent spelling of each."""
    return (
        repartition_small_input(usable(listings), *_ADDRESS_KEY)
        .groupBy(*_ADDRESS_KEY)
        .count()
        .groupBy("state", address_key("address").alias("address_key"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            min_by("address", struct(-col("count"), "address")).alias("usual_address"),
        )
        .filter(col("spellings") > 1)
    )


def address_parts(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Parse ``<street> <town>, <ST> <ZIP>``, using the longest matching town name for the ZIP."""
    state_zip_pattern = r", [A-Za-z]{2} [0-9]{5}(-[0-9]{4})?\z"
    towns_longest_first = sort_array(collect_set(struct(-length("city"), "city")))[
        "city"
    ]
    towns_by_zip = (
        places.filter(col("city") != "")
        .groupBy(col("state").alias("address_state"), col("zip_code").alias("zip5"))
        .agg(towns_longest_first.alias("towns"))
    )

    def ends_with_town(town: Column) -> Column:
        street_and_town, town_suffix = (
            lower(concat(lit(" "), text)) for text in ("head", town)
        )
        return street_and_town.endswith(town_suffix)

    street = left("head", length("head") - coalesce(length("town"), lit(0)))
    usable_listings = repartition_small_input(usable(listings), "listing_id")
    return (
        with_pushdown_barrier(
            usable_listings, ending=regexp_substr("address", lit(state_zip_pattern))
        )
        .filter(col("ending").isNotNull())
        .select(
            "listing_id",
            left("address", length("address") - length("ending")).alias("head"),
            lower(substring("ending", 3, 2)).alias("address_state"),
            substring("ending", 6, ZIP_LENGTH).alias("zip5"),
        )
        .join(towns_by_zip, ["address_state", "zip5"], "left")
        .withColumn("town", get(F.filter("towns", ends_with_town), 0))
        .select(
            "listing_id",
            null_if_empty(trimmed(street)).alias("street"),
            "town",
            "address_state",
            "zip5",
        )
    )
