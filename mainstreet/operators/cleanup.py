"""Clean listings: filter to usable records, enrich by ZIP code and flag duplicate addresses.

The ZIP lookup is joined without a hint. It does not grow with the listings, so it normally stays
under the broadcast threshold; a larger one is shuffled, with AQE splitting skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    substring,
    when,
)

from mainstreet.functions.contacts import zip_code
from mainstreet.operators.ordering import nulls_last, order_within_groups
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import with_pushdown_barrier, is_small

ZIP_LENGTH = 5


def has_name_or_phone() -> Column:
    return col("business_name").isNotNull() | col("phone_number").isNotNull()


def is_usable() -> Column:
    """A record is usable if it has an address, and a name or a phone number."""
    return col("address").isNotNull() & has_name_or_phone()


def usable(listings: DataFrame) -> DataFrame:
    return listings.filter(is_usable())


def with_zip(listings: DataFrame) -> DataFrame:
    return with_pushdown_barrier(listings, zip_code=zip_code("address"))


def located(
    listings: DataFrame, zip_lookup: DataFrame, by_zip5: bool = False
) -> DataFrame:
    """Join usable listings to ``zip_lookup`` on state and ZIP code, returning one row per match.

    Adds ``zip_code``, ``city`` and ``county``. A ZIP+4 does not match a five-digit code unless
    ``by_zip5`` is set, which adds its first five digits as ``zip5`` and joins on that instead.
    """
    df = with_zip(usable(listings))
    join_key = "zip_code"
    if by_zip5:
        df = df.withColumn("zip5", substring("zip_code", 1, ZIP_LENGTH))
        join_key = "zip5"
    lookup = zip_lookup.select(
        "state", col("zip_code").cast("string").alias(join_key), "city", "county"
    )
    return df.join(lookup, ["state", join_key]).select(*df.columns, "city", "county")


def flag_shared_addresses(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add ``is_duplicate`` and ``address_rank``, both by exact address within a state.

    Rows are shuffled once and returned sorted by state and address. Salting by ``id_columns``
    spreads a skewed address, such as a mail drop, over several tasks.
    """
    ranked = order_within_groups(df, ["state"], ["address"]).rank(
        "address_rank", "_peers", salt_by=id_columns
    )
    return ranked.select(
        *df.columns, (col("_peers") > 1).alias("is_duplicate"), "address_rank"
    )


def report(
    listings: DataFrame, zip_lookup: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    return flag_shared_addresses(located(listings, zip_lookup), id_columns)


def flag_duplicates_by_count(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add only ``is_duplicate``, which requires a count per address but no ranking."""
    keys = ["state", "address"]
    if is_small(df):
        return df.withColumn(
            "is_duplicate", count("*").over(Window.partitionBy(*keys)) > 1
        )
    duplicates = (
        df.groupBy(*keys)
        .agg((count("*") > 1).alias("is_duplicate"))
        .filter("is_duplicate")
    )
    flagged = salted_join(df, duplicates, keys, "left", salt_by=id_columns)
    return flagged.select(*df.columns, "is_duplicate").fillna({"is_duplicate": False})


def with_sheet_position(
    located_rows: DataFrame, source_order: Sequence[str]
) -> DataFrame:
    """Add ``sheet_pos``, a zero-based row number per state, by address and then source order.

    Sorting makes equal addresses adjacent, so ``is_duplicate`` is computed in the same pass.
    """
    address = col("address")
    sort_keys = [address, *source_order, *nulls_last("city"), *nulls_last("county")]
    numbered = order_within_groups(located_rows, ["state"], sort_keys).with_neighbours(
        "_n", address, "_up", "_down"
    )
    is_duplicate = address.eqNullSafe(col("_up")) | address.eqNullSafe(col("_down"))
    new_columns = {"sheet_pos": col("_n") - 1, "is_duplicate": is_duplicate}
    return numbered.withColumns(new_columns).drop("_n", "_up", "_down")


def get_rejected_listings(listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Return listings dropped by ``located``, with ``zip_code``, ``reason`` and ``zip_state``."""
    states_by_zip = zip_lookup.groupBy("zip_code").agg(
        collect_set("state").alias("_states")
    )
    reason = (
        when(~has_name_or_phone(), "unidentified")
        .when(col("address").isNull(), "no_address")
        .when(col("zip_code").isNull(), "no_zip")
        .when(array_contains("_states", col("state")), None)
        .when(length("zip_code") > ZIP_LENGTH, "zip_plus_four")
        .when(col("_states").isNotNull(), "other_state")
        .otherwise("unknown_zip")
    )
    zip_state = when(col("reason") == "other_state", array_min("_states"))
    return (
        with_zip(listings)
        .join(states_by_zip, "zip_code", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(*listings.columns, "zip_code", "reason", zip_state.alias("zip_state"))
    )


def compute_funnel_counts(listings: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Count the rows that pass each cleanup step per state, using only per-address aggregates."""
    match_counts = zip_lookup.groupBy("state", "zip_code").agg(
        count("*").alias("matches")
    )
    address_counts = listings.groupBy("state", "address").agg(
        count("*").alias("all"),
        count_if(has_name_or_phone()).alias("named"),
        count_if(is_usable()).alias("kept"),
    )
    report_count = col("kept") * coalesce("matches", lit(0))

    def sum_if(row_count: Column, condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        with_zip(address_counts)
        .join(match_counts, ["state", "zip_code"], "left")
        .groupBy("state")
        .agg(
            F.sum("all").alias("input_rows"),
            F.sum("named").alias("identified"),
            F.sum("kept").alias("usable"),
            sum_if(col("kept"), col("zip_code").isNotNull()).alias("with_zip"),
            sum_if(col("kept"), report_count > 0).alias("matched"),
            F.sum(report_count).alias("report_rows"),
            sum_if(report_count, report_count > 1).alias("flagged_rows"),
        )
    )
