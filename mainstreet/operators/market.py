"""Market analytics on business listings by location, industry and category."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    bit_count,
    broadcast,
    col,
    collect_set,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    lower,
    row_number,
    size,
    when,
)

from mainstreet.functions.text import categories
from mainstreet.operators.cleanup import usable
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize, repartition_small_input
from mainstreet.sources.dimensions import Industry

_MAX_EXEMPT_BUSINESSES = 100


def county_industry_rollup(report_rows: DataFrame) -> DataFrame:
    """Count rows and distinct businesses per ``level``, from grand total (0) to industry (3)."""
    keys = ["state", "county", "industry"]
    grouping_sets = [[*keys[:depth], "profile_url"] for depth in range(len(keys) + 1)]
    return (
        report_rows.groupingSets(grouping_sets, *keys, "profile_url")
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("level"),
            count("*").alias("rows"),
            count_if("is_duplicate").alias("flagged"),
            (count("external_link") > 0).alias("has_website"),
        )
        .groupBy("level", *keys)
        .agg(
            F.sum("rows").alias("report_rows"),
            F.sum("flagged").alias("flagged_rows"),
            count("*").alias("businesses"),
            count_if("has_website").alias("with_website"),
        )
    )


def get_top_cities(report_rows: DataFrame, limit: int) -> DataFrame:
    """Return each state's top cities by distinct businesses, with their share of its total."""
    with_city = report_rows.filter(col("city").isNotNull())
    business_count = count_distinct("profile_url")
    rank_window = Window.partitionBy("state").orderBy(desc("businesses"), "city")
    return (
        with_city.groupBy("state", "city")
        .agg(business_count.alias("businesses"))
        .withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= limit)
        .join(with_city.groupBy("state").agg(business_count.alias("in_state")), "state")
        .withColumn("share", col("businesses") / col("in_state"))
        .select("state", "city_rank", "city", "businesses", "share")
    )


def _extract_categories(listings: DataFrame) -> DataFrame:
    category = explode(categories(col("additional_info")))
    usable_listings = repartition_small_input(usable(listings), "profile_url")
    return usable_listings.select("industry", "profile_url", category.alias("category"))


def category_counts(listings: DataFrame) -> DataFrame:
    return (
        _extract_categories(listings)
        .groupBy("industry", "category")
        .agg(
            count("*").alias("listing_rows"),
            count_distinct("profile_url").alias("businesses"),
        )
    )


def category_associations(listings: DataFrame, min_support: int) -> DataFrame:
    """Compute confidence and lift for category pairs listed by at least ``min_support`` businesses.

    Up to ``min_support - 1`` businesses with the most categories are excluded from the self-join,
    since their pairs could outnumber all others. No frequent pair is lost, because at least one
    other business must list it. The remaining businesses generate candidate pairs from frequent
    categories, and the excluded businesses still count towards each pair's support.
    """
    items = materialize(
        _extract_categories(listings).select("profile_url", "category").distinct()
    )
    businesses = items.groupBy("profile_url").agg(count("*").alias("breadth"))
    exempt_count = min(max(min_support - 1, 0), _MAX_EXEMPT_BUSINESSES)
    exempt = businesses.orderBy(desc("breadth"), "profile_url").limit(exempt_count)
    flagged = items.join(broadcast(exempt), "profile_url", "left")
    is_exempt = col("breadth").isNotNull()
    frequent_categories = materialize(
        flagged.groupBy("category")
        .agg(
            count("*").alias("holders"),
            collect_set(when(is_exempt, col("profile_url"))).alias("broadest"),
        )
        .filter(col("holders") >= min_support)
    )
    non_exempt = flagged.filter(~is_exempt)
    eligible = salted_join(
        non_exempt,
        frequent_categories.select("category"),
        ["category"],
        salt_by=["profile_url"],
    )
    eligible = materialize(eligible.select("profile_url", "category"))
    a, b = (
        eligible.select("profile_url", col("category").alias(f"category_{s}"))
        for s in "ab"
    )
    support = col("count") + size(array_intersect("broadest_a", "broadest_b"))
    confidence = support / col("holders_a")
    pairs = materialize(
        salted_join(a, b, ["profile_url"], salt_by=["category_a"])
        .filter(col("category_a") != col("category_b"))
        .groupBy("category_a", "category_b")
        .count()
    )
    for side, other_side in ("ab", "ba"):
        lookup = frequent_categories.toDF(
            *(f"{name}_{side}" for name in frequent_categories.columns)
        )
        pairs = salted_join(
            pairs, lookup, [f"category_{side}"], salt_by=[f"category_{other_side}"]
        )
    return pairs.filter(support >= min_support).select(
        "category_a",
        "category_b",
        support.alias("together"),
        confidence.alias("confidence"),
        (confidence * businesses.agg(count("*")).scalar() / col("holders_b")).alias(
            "lift"
        ),
    )


def match_industries(listings: DataFrame, industries: Sequence[Industry]) -> DataFrame:
    """Find the industries whose name or keywords appear in each listing's name or description."""

    def mentions(industry: Industry) -> Column:
        terms = [
            lower(lit(term))
            for term in (industry.name, *filter(None, industry.keywords))
        ]
        return reduce(
            or_, (contains(text, term) for text in ("name", "about") for term in terms)
        )

    matches = array(
        *(when(mentions(industry), industry.name) for industry in industries)
    )
    match_status = (
        when(array_contains("found", col("industry")), "confirmed")
        .when(size("found") > 0, "other")
        .otherwise("unknown")
    )
    return (
        repartition_small_input(usable(listings), "listing_id")
        .withColumns(
            {"name": lower("business_name"), "about": lower("additional_info")}
        )
        .withColumn("found", array_compact(matches.cast("array<string>")))
        .select(
            "listing_id",
            "industry",
            array_join("found", "|").alias("matched"),
            match_status.alias("verdict"),
        )
    )
