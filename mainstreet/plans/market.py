"""Jobs that analyze businesses by location, industry and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mainstreet.functions.times import parse_iso_timestamp
from mainstreet.models import industry, segments
from mainstreet.models.store import ModelStore
from mainstreet.operators import cleanup, market
from mainstreet.plans.defaults import LATEST_WEEK
from mainstreet.runtime import materialize, resolve_output_folder
from mainstreet.sources import dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.tables import load

__all__ = [
    "county_industry_rollup",
    "top_cities_per_state",
    "category_counts",
    "category_associations",
    "industry_keyword_match",
    "industry_classifier",
    "business_segments",
]


def county_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report's business counts by state, county and industry, with exact subtotals."""
    listings = load(spark, data_dir, "listings")
    places = load(spark, data_dir, "zip_places")
    flagged = cleanup.flag_duplicates_by_count(
        cleanup.located(listings, places), ["listing_id"]
    )
    return market.county_industry_rollup(flagged)


def top_cities_per_state(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each state's top cities by business count, using ZIP code rather than search city."""
    listings = load(spark, data_dir, "listings")
    places = load(spark, data_dir, "zip_places")
    return market.get_top_cities(cleanup.located(listings, places), limit)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by search term and listed category."""
    return market.category_counts(load(spark, data_dir, "listings"))


def category_associations(
    spark: SparkSession, data_dir: str, *, min_businesses: int = 3
) -> DataFrame:
    """Find co-occurring business categories as candidates for new search terms."""
    return market.category_associations(
        load(spark, data_dir, "listings"), min_businesses
    )


def industry_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listing's text matches keywords for the industry it was found under."""
    industries = dimensions.load_industries(spark, data_dir)
    return market.match_industries(load(spark, data_dir, "listings"), industries)


def industry_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: str = LATEST_WEEK,
) -> DataFrame:
    """Train an industry classifier on listings before ``cutoff`` and flag mismatches in the rest.

    The model is saved to ``<output>/industry_model`` and reloaded for scoring. Agreement rates
    between its predictions and the holdout labels are written to ``<output>/industry_agreement``.
    """
    folder = resolve_output_folder(spark, output)
    labelled = cleanup.usable(load(spark, data_dir, "listings")).dropna(
        subset="industry"
    )
    is_before_cutoff = col("harvested_at") < parse_iso_timestamp(cutoff)
    if labelled.filter(is_before_cutoff).isEmpty():
        raise ValueError(
            f"there are no labelled listings before {cutoff} to learn from"
        )
    store = ModelStore(spark, f"{folder}/industry_model")
    store.save(industry.train(labelled.filter(is_before_cutoff)))
    scored = materialize(
        industry.score(store.load(), labelled.filter(~is_before_cutoff))
    )
    save(industry.compute_agreement_rates(scored), f"{folder}/industry_agreement")
    return scored


def business_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_segments: int = 20,
) -> DataFrame:
    """Cluster businesses by category into market segments more granular than the search terms.

    The model is saved to ``<output>/segment_model``. Each segment's size and most frequent
    categories are written to ``<output>/segment_summary``.
    """
    folder = resolve_output_folder(spark, output)
    listings = materialize(
        segments.get_category_sets(load(spark, data_dir, "listings"))
    )
    if listings.isEmpty():
        return spark.createDataFrame(
            [], "listing_id bigint, category_count int, segment int"
        )
    model = segments.train(listings, max_segments)
    ModelStore(spark, f"{folder}/segment_model").save(model)
    assignments = materialize(segments.assign_segments(model, listings))
    save(segments.summarize_segments(assignments), f"{folder}/segment_summary")
    return assignments.select(
        "listing_id", size("categories").alias("category_count"), "segment"
    )
