"""Deduplicate listings across states and weeks into business records and contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    length,
    lit,
    lower,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from mainstreet.fields import FIELDS, PROFILE_KEY
from mainstreet.functions.contacts import (
    format_email_list,
    extract_lowercase_emails,
    phone_key,
)
from mainstreet.functions.urls import host
from mainstreet.operators.cleanup import usable
from mainstreet.operators.components import components
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.pages import current_pages
from mainstreet.operators.skew import last_per_key, salted_join
from mainstreet.runtime import materialize, repartition_small_input

HARVEST_ORDER = ["harvested_at", "listing_id"]
IDENTITY_FIELDS = ["business_name", "address", "phone_number", "external_link"]


def to_current_records(listings: DataFrame) -> DataFrame:
    """Project usable listings to the input and output schema of ``merge_current_records``."""
    return usable(listings).select(
        *PROFILE_KEY,
        "listing_id",
        *FIELDS,
        "harvested_at",
        col("harvested_at").alias("first_harvested_at"),
        lit(1).cast("bigint").alias("harvests"),
    )


def merge_current_records(records: DataFrame) -> DataFrame:
    """Return the latest record per state and profile, with first harvest time and harvest count."""
    aggs = {
        "first_harvested_at": F.min("first_harvested_at"),
        "harvests": F.sum("harvests"),
    }
    merged = last_per_key(
        records,
        PROFILE_KEY,
        HARVEST_ORDER,
        *(agg.alias(f"_{name}") for name, agg in aggs.items()),
    )
    return merged.drop(*aggs).withColumnsRenamed({f"_{name}": name for name in aggs})


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per state and profile, tracking changes to identity fields."""
    identity = struct(*IDENTITY_FIELDS)
    records = usable(listings).select(*PROFILE_KEY, *HARVEST_ORDER, *IDENTITY_FIELDS)
    changes = materialize(
        order_within_groups(records, PROFILE_KEY, HARVEST_ORDER)
        .lag(identity, "previous")
        .filter(~identity.eqNullSafe(col("previous")))
        .drop("previous")
    )
    return (
        order_within_groups(changes, PROFILE_KEY, HARVEST_ORDER)
        .with_neighbours("version", col("harvested_at"), "earlier", "valid_to")
        .select(
            *PROFILE_KEY,
            col("version").cast("int"),
            *IDENTITY_FIELDS,
            col("harvested_at").alias("valid_from"),
            "valid_to",
        )
    )


def cluster_profiles(listings: DataFrame) -> DataFrame:
    """Cluster profiles that match transitively on phone number, or on name and address.

    Each profile is linked only to the minimum profile URL with the same match key, so a common
    key, such as a call centre's number, produces a star graph rather than all pairwise edges.
    """
    name = lower("business_name")
    address = lower("address")
    name_address_key = concat(length(name).cast("string"), lit(":"), name, address)
    match_keys = materialize(
        repartition_small_input(usable(listings), "profile_url")
        .select(
            "profile_url", explode(array(phone_key("phone_number"), name_address_key))
        )
        .toDF("profile_url", "trait")
        .distinct()
    )
    hubs = (
        match_keys.groupBy("trait")
        .agg(F.min("profile_url").alias("hub"), count("*").alias("profiles"))
        .filter(col("profiles") > 1)
    )
    edges = salted_join(match_keys, hubs, ["trait"], salt_by=["profile_url"])
    labels = components(edges.select("profile_url", "hub")).toDF(
        "profile_url", "component"
    )
    clusters = labels.groupBy("component").agg(
        F.min("profile_url").alias("cluster_url"), count("*").alias("cluster_size")
    )
    members = salted_join(labels, clusters, ["component"], salt_by=["profile_url"])
    return (
        match_keys.select("profile_url")
        .distinct()
        .join(members, "profile_url", "left")
        .select(
            "profile_url",
            coalesce("cluster_url", "profile_url").alias("cluster_url"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def build_master_records(listings: DataFrame, profile_clusters: DataFrame) -> DataFrame:
    """Build one record per cluster with its latest non-null identity values and all its e-mails."""

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct(*HARVEST_ORDER))).alias(
            name
        )

    usable_listings = repartition_small_input(usable(listings), "listing_id")
    return (
        salted_join(
            usable_listings, profile_clusters, ["profile_url"], salt_by=["listing_id"]
        )
        .select(
            "*",
            posexplode_outer(extract_lowercase_emails("emails")).alias("nth", "email"),
        )
        .groupBy("cluster_url")
        .agg(
            F.max("cluster_size").alias("profiles"),
            count_if(coalesce("nth", lit(0)) == 0).alias("listing_rows"),
            *map(latest_non_null, IDENTITY_FIELDS),
            format_email_list(collect_set("email")).alias("emails"),
        )
    )


def contact_list(listings: DataFrame) -> DataFrame:
    """Deduplicate stored e-mail addresses per state, keeping the latest listing for each."""
    contacts = usable(listings).select(
        "state",
        explode(extract_lowercase_emails("emails")).alias("email"),
        "profile_url",
        *HARVEST_ORDER,
        "business_name",
        "phone_number",
    )
    business_count = count_distinct("profile_url").alias("businesses")
    return last_per_key(
        contacts, ["state", "email"], HARVEST_ORDER, business_count
    ).select(
        "state", "email", "businesses", "listing_id", "business_name", "phone_number"
    )


def detect_email_changes(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each business's stored e-mails with those on its website, if it is readable."""
    records = usable(listings).select(
        *PROFILE_KEY, *HARVEST_ORDER, "external_link", "emails"
    )
    latest = last_per_key(records, PROFILE_KEY, HARVEST_ORDER)
    with_link = materialize(latest.filter(col("external_link").isNotNull()))
    emails_by_change = create_map(
        *(lit("kept"), array_intersect("old", "new")),
        *(lit("added"), array_except("new", "old")),
        *(lit("gone"), array_except("old", "new")),
    )
    return (
        salted_join(
            with_link,
            sites.filter("has_body"),
            ["external_link"],
            salt_by=["listing_id"],
        )
        .withColumn("old", extract_lowercase_emails("emails"))
        .withColumn("new", transform("site_emails", lambda email: lower(email)))
        .select(*PROFILE_KEY, explode(emails_by_change).alias("change", "emails"))
        .select(*PROFILE_KEY, explode("emails").alias("email"), "change")
    )


def find_business_chains(listings: DataFrame, website_fetches: DataFrame) -> DataFrame:
    """Find website hosts shared by multiple profiles, after resolving redirects."""
    with_link = usable(listings).filter(col("external_link").isNotNull())
    redirects = (
        current_pages(website_fetches, final_url=col("final_url"))
        .filter(col("final_url") != col("url"))
        .withColumnRenamed("url", "external_link")
    )
    return (
        salted_join(
            with_link, redirects, ["external_link"], "left", salt_by=["listing_id"]
        )
        .groupBy(host(coalesce("final_url", "external_link")).alias("host"))
        .agg(
            count_distinct("profile_url").alias("businesses"),
            count_distinct("state").alias("states"),
            count_distinct("address").alias("addresses"),
        )
        .filter(col("host").isNotNull() & (col("businesses") > 1))
    )
