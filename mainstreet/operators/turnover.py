"""Detect businesses that appear, disappear or reappear between weekly harvests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, stack, when

from mainstreet.fields import CITY_KEY, PROFILE_KEY
from mainstreet.functions.times import utc_week
from mainstreet.operators.businesses import HARVEST_ORDER
from mainstreet.operators.skew import last_per_key, salted_join
from mainstreet.runtime import materialize

_OUTPUT_COLUMNS = ["listing_id", "search_city", "business_name"]


def compute_weekly_changes(listings: DataFrame) -> DataFrame:
    """Return each week a business is ``new``, ``gone`` or ``back``, with its listing as of then.

    A business is gone if the city of its latest listing is harvested again before the business is
    seen anywhere in its state. Listings are first deduplicated to one row a week per business and
    per city, so no window partition has more rows than there are weeks.
    """
    week = utc_week("harvested_at").alias("week")
    with_week = listings.select(*PROFILE_KEY, week, "harvested_at", *_OUTPUT_COLUMNS)
    city_window, business_window = (
        Window.partitionBy(k).orderBy("week") for k in (CITY_KEY, PROFILE_KEY)
    )
    city_week_key = [*CITY_KEY, "week"]
    city_harvests = (
        with_week.select(*city_week_key)
        .distinct()
        .withColumn("revisit", lead("week").over(city_window))
    )
    weekly_listings = materialize(
        last_per_key(with_week, [*PROFILE_KEY, "week"], HARVEST_ORDER)
    )

    next_seen_week = lead("week").over(business_window)
    missed_week = when(
        next_seen_week.isNull() | (col("revisit") < next_seen_week), col("revisit")
    )
    arrival_type = when(row_number().over(business_window) == 1, "new").when(
        lag("missed").over(business_window).isNotNull(), "back"
    )
    changes = stack(lit(2), "week", "arrival", "missed", lit("gone"))
    return (
        salted_join(
            weekly_listings, city_harvests, city_week_key, salt_by=["listing_id"]
        )
        .withColumn("missed", missed_week)
        .withColumn("arrival", arrival_type)
        .select(*PROFILE_KEY, changes.alias("week_start", "change"), *_OUTPUT_COLUMNS)
        .dropna(subset=["week_start", "change"])
    )
