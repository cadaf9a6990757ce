"""Build business records by joining searches to fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from mainstreet.fields import DETAIL_CLASSES, FIELDS, PROFILE_KEY, VISIT_ORDER
from mainstreet.functions.contacts import format_email_list
from mainstreet.operators.directory import (
    Directory,
    detail,
    other_details,
    record_columns,
)
from mainstreet.operators.pages import get_latest_statuses
from mainstreet.operators.sightings import filter_unvisited
from mainstreet.operators.skew import first_per_key, salted_join
from mainstreet.operators.websites import (
    site_emails,
    build_site_visits,
    with_site_emails,
)
from mainstreet.runtime import materialize

RECORD_COLUMNS = [*PROFILE_KEY, "search_city", *FIELDS]


def profiles_to_visit(
    searches: DataFrame, directory: Directory, visited: DataFrame | None = None
) -> DataFrame:
    """Return the first result card per state and profile, excluding profiles in ``visited``."""
    cards = directory.cards(searches.select("search_url"))
    results = searches.join(
        cards.withColumnRenamed("page_url", "search_url"), "search_url"
    )
    first_cards = first_per_key(
        results.drop("search_url"), PROFILE_KEY, [*VISIT_ORDER, "industry"]
    )
    return materialize(
        first_cards if visited is None else filter_unvisited(first_cards, visited)
    )


def read_profiles(visits: DataFrame, directory: Directory) -> DataFrame:
    """Add profile fields to each visit, storing details with no dedicated column in ``extras``.

    A profile with no page or no details is kept with null fields, including ``industry``.
    """
    profiles = (
        directory.profiles(visits.select("profile_url"))
        .withColumns(record_columns() | {"extras": other_details()})
        .select(
            "profile_url", "has_details", *DETAIL_CLASSES, "additional_info", "extras"
        )
    )
    industry = when(col("has_details"), col("industry"))
    return visits.join(profiles, "profile_url", "left").withColumn("industry", industry)


def with_emails(businesses: DataFrame, website_fetches: DataFrame) -> DataFrame:
    """Build the final records by adding website e-mails to the output of ``read_profiles``."""
    sites = site_emails(website_fetches, businesses.select("external_link").dropna())
    return (
        with_site_emails(businesses, sites, salt_by=PROFILE_KEY)
        .withColumn("emails", format_email_list("site_emails"))
        .select(*RECORD_COLUMNS, *VISIT_ORDER, "extras")
    )


def get_harvest_outcomes(
    businesses: DataFrame, directory_fetches: DataFrame, website_fetches: DataFrame
) -> DataFrame:
    """Label each ``read_profiles`` row with the step at which the crawl found e-mails or stopped.

    ``last_url`` is that step's page, and ``last_status`` is the status of its latest fetch.
    """
    base_columns = [*PROFILE_KEY, "search_city"]
    businesses = materialize(
        businesses.select(*base_columns, "has_details", "external_link")
    )
    sites = build_site_visits(
        website_fetches, businesses.select("external_link").dropna()
    )
    outcome_rules = [
        ("no_profile", "profile_url", col("has_details").isNull()),
        ("no_details", "profile_url", ~col("has_details")),
        ("no_website", "profile_url", col("external_link").isNull()),
        ("website_missing", "external_link", col("has_body").isNull()),
        ("found_on_website", "external_link", size("emails") > 0),
        ("no_contact_link", "external_link", col("contact_url").isNull()),
        ("contact_missing", "contact_url", col("contact_emails").isNull()),
        ("found_on_contact", "contact_url", size("contact_emails") > 0),
        ("no_emails", "contact_url", lit(True)),
    ]
    outcome_cases = (
        when(cond, struct(lit(name), col(url).alias("url"), lit(url == "profile_url")))
        for name, url, cond in outcome_rules
    )
    outcome = coalesce(*outcome_cases).cast(
        "struct<outcome: string, url: string, is_profile: boolean>"
    )
    with_sites = salted_join(
        businesses, sites, ["external_link"], "left", salt_by=PROFILE_KEY
    )
    outcomes = materialize(
        with_sites.withColumn("end", outcome).select(*base_columns, "end.*")
    )
    directory_statuses = get_latest_statuses(directory_fetches).withColumn(
        "is_profile", lit(True)
    )
    website_statuses = get_latest_statuses(website_fetches).withColumn(
        "is_profile", lit(False)
    )
    statuses = directory_statuses.union(website_statuses)
    return salted_join(
        outcomes, statuses, ["url", "is_profile"], "left", salt_by=PROFILE_KEY
    ).select(*base_columns, "outcome", col("url").alias("last_url"), "last_status")


def join_result_cards(
    df: DataFrame,
    url_column: str,
    directory: Directory,
    limit: int | None = None,
    link_as_text: bool = False,
) -> DataFrame:
    """Join each row of ``df`` to the cards on its results page and their profile details.

    Rows are not deduplicated, but each page is parsed only once. With ``link_as_text``,
    ``external_link`` holds the display text of the profile's website detail, not the link target.
    """
    df = materialize(df)
    cards = directory.cards(df.select(url_column), limit)
    cards = cards.withColumnRenamed("page_url", url_column)
    visits = materialize(salted_join(df, cards, [url_column], salt_by=df.columns))
    columns = record_columns() | {"extras": other_details()}
    if link_as_text:
        columns["external_link"] = detail(DETAIL_CLASSES["external_link"])
    profiles = (
        directory.profiles(visits.select("profile_url"))
        .withColumns(columns)
        .select("profile_url", *DETAIL_CLASSES, "extras")
    )
    return salted_join(
        visits, profiles, ["profile_url"], "left", salt_by=visits.columns
    )
