"""Jobs for business entity resolution and contact lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from mainstreet.models import matching
from mainstreet.operators import businesses, cleanup, similarity, websites
from mainstreet.runtime import materialize, resolve_output_folder
from mainstreet.sources.city_files import write_csv
from mainstreet.sources.commits import save
from mainstreet.sources.tables import load

__all__ = [
    "business_clusters",
    "business_master",
    "similar_business_names",
    "duplicate_match_scores",
    "website_chains",
    "contact_list",
    "email_refresh_changes",
]


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles transitively connected by a shared phone, or a shared name and address."""
    return businesses.cluster_profiles(load(spark, data_dir, "listings"))


def business_master(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build one master record per profile cluster, with its latest details and all its e-mails.

    Writes the records to ``<output>/business_master`` and the profile mapping to
    ``<output>/profile_to_master``.
    """
    folder = resolve_output_folder(spark, output)
    listings = load(spark, data_dir, "listings")
    mapping = save(businesses.cluster_profiles(listings), f"{folder}/profile_to_master")
    return save(
        businesses.build_master_records(listings, mapping), f"{folder}/business_master"
    )


def similar_business_names(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.8
) -> DataFrame:
    """Find near-duplicate business names within each ZIP code, for review."""
    names = (
        cleanup.with_zip(cleanup.usable(load(spark, data_dir, "listings")))
        .select("state", "zip_code", lower("business_name").alias("name"))
        .filter(col("zip_code").isNotNull())
    )
    return similarity.find_similar_names(names, ["state", "zip_code"], min_similarity)


def duplicate_match_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score how likely two profiles at the same address are to be the same business.

    The model is trained unsupervised on name, phone, website and category agreement. Its weights
    are written to ``<output>/match_weights``. The result contains every predicted match, with the
    ``business_id`` of its connected component, and each profile's highest-scoring pair.
    """
    profiles = materialize(matching.occupants(load(spark, data_dir, "listings")))
    pairs = materialize(matching.build_candidate_pairs(profiles))
    model = matching.train(pairs, matching.build_random_pairs(profiles))
    save(model.to_table(spark), f"{resolve_output_folder(spark, output)}/match_weights")
    return matching.select_pairs_for_review(model.score(pairs))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains: businesses whose links resolve to the same website after redirects."""
    listings = load(spark, data_dir, "listings")
    fetches = load(spark, data_dir, "website_pages")
    return businesses.find_business_chains(listings, fetches)


def contact_list(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate stored e-mails per state and write them as per-state CSV to ``<output>/contacts``."""
    contacts = materialize(businesses.contact_list(load(spark, data_dir, "listings")))
    folder = f"{resolve_output_folder(spark, output)}/contacts"
    write_csv(contacts, folder, ["state"], ["email"], contacts.drop("state").columns)
    return contacts


def email_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's stored e-mails with its website to find kept, lost and added ones."""
    listings = load(spark, data_dir, "listings")
    fetches = load(spark, data_dir, "website_pages")
    sites = websites.site_emails(fetches, listings.select("external_link"))
    return businesses.detect_email_changes(listings, sites)
