"""Extract text, links, contact pages and e-mail addresses from business websites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
)

from mainstreet.functions import pages
from mainstreet.functions.contacts import (
    union_emails,
    emails_in,
    extract_lowercase_emails,
)
from mainstreet.functions.urls import host
from mainstreet.operators.pages import (
    current_pages,
    landing_url,
    should_prefilter,
    filter_with_html,
)
from mainstreet.operators.reachability import find_nearest_marks
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize

# Substrings that identify an href as a link to a contact page.
CONTACT_SPELLINGS = ("contact", "Contact", "CONTACT")


def _extract_body_emails() -> Column:
    return emails_in(pages.body_text("html"))


def extract_body_texts(fetches: DataFrame) -> DataFrame:
    return current_pages(fetches, body_text=pages.body_text("html"))


def links(fetches: DataFrame) -> DataFrame:
    """Return each anchor's absolute ``link`` and whether it points to the page's own host."""
    return (
        current_pages(
            fetches, links=pages.links("html", landing_url()), site=host(landing_url())
        )
        .select("url", "site", posexplode("links").alias("link_pos", "link"))
        .withColumn("is_internal", coalesce(host("link") == col("site"), lit(False)))
        .drop("site")
    )


def extract_contact_links(
    fetches: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return each page with the ``href`` and ``contact_url`` of its first contact link, if any."""
    contact_anchor = pages.extract_first_anchor(
        "html", landing_url(), CONTACT_SPELLINGS
    )
    parsed_pages = current_pages(fetches, wanted, contact=contact_anchor)
    return parsed_pages.select(
        "url", "contact.href", col("contact.link").alias("contact_url")
    )


def contact_links(fetches: DataFrame) -> DataFrame:
    """Return the pages that have a contact link, and whether the linked page was fetched."""
    parsed_pages = materialize(extract_contact_links(fetches))
    with_contact_link = parsed_pages.filter(col("contact_url").isNotNull())
    fetched_urls = parsed_pages.select(
        col("url").alias("contact_url"), lit(True).alias("is_fetched")
    )
    return (
        salted_join(
            with_contact_link, fetched_urls, ["contact_url"], "left", salt_by=["url"]
        )
        .select("url", "href", "contact_url", "is_fetched")
        .fillna({"is_fetched": False})
    )


def page_emails(fetches: DataFrame) -> DataFrame:
    """Count the mentions of each e-mail address per page."""
    return (
        current_pages(fetches, emails=_extract_body_emails())
        .select("url", explode("emails").alias("email"))
        .groupBy("url", "email")
        .agg(count("*").cast("int").alias("mentions"))
    )


def build_site_visits(fetches: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Extract each page's e-mails and contact link, keyed by its URL as ``external_link``.

    ``emails`` come from the page itself, and ``contact_emails`` from its ``contact_url`` (null if
    that page is missing). A page is not reparsed for each business that links to it. For a large
    fetch log, only the ``wanted`` pages are parsed, followed by their contact pages.
    """
    page = pages.extract_text_and_first_anchor("html", landing_url(), CONTACT_SPELLINGS)
    body = page["body_text"]
    page_columns = {
        "has_body": body.isNotNull(),
        "emails": array_distinct(emails_in(body)),
        "contact_url": page["anchor"]["link"],
    }
    if should_prefilter(wanted, fetches):
        parsed_pages = materialize(current_pages(fetches, wanted, **page_columns))
        contact_urls = parsed_pages.select("contact_url")
        target_pages = current_pages(
            fetches, contact_urls, emails=array_distinct(_extract_body_emails())
        )
    else:
        parsed_pages = target_pages = materialize(
            current_pages(fetches, **page_columns)
        )
    contact_pages = target_pages.select(
        col("url").alias("contact_url"),
        coalesce("emails", array()).alias("contact_emails"),
    )
    visits = salted_join(
        parsed_pages, contact_pages, ["contact_url"], "left", salt_by=["url"]
    )
    return visits.withColumnRenamed("url", "external_link")


def site_emails(fetches: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Return ``build_site_visits`` with the e-mails of both pages combined in ``site_emails``."""
    all_emails = union_emails("emails", "contact_emails").alias("site_emails")
    return build_site_visits(fetches, wanted).select(
        "external_link", "has_body", "contact_url", all_emails
    )


def with_site_emails(
    businesses: DataFrame, sites: DataFrame, salt_by: list[str]
) -> DataFrame:
    """Left join the ``site_emails`` columns. Businesses with no page get an empty e-mail array."""
    joined = salted_join(businesses, sites, ["external_link"], "left", salt_by=salt_by)
    return joined.withColumn("site_emails", coalesce("site_emails", array()))


def shared_emails(fetches: DataFrame, min_hosts: int) -> DataFrame:
    """Return the e-mail addresses found on at least ``min_hosts`` hosts, ignoring case."""
    return (
        current_pages(fetches, emails=extract_lowercase_emails(pages.body_text("html")))
        .select(host("url").alias("host"), explode("emails").alias("email"))
        .filter(col("host").isNotNull())
        .groupBy("email")
        .agg(
            count_distinct("host").alias("hosts"),
            count("*").alias("pages"),
            F.min("host").alias("first_host"),
        )
        .filter(col("hosts") >= min_hosts)
    )


def extract_email_sightings(fetches: DataFrame) -> DataFrame:
    """Return ``host``, ``email`` and ``fetched_at`` for every fetch, including superseded ones."""
    return (
        filter_with_html(fetches)
        .withColumn("host", host(landing_url()))
        .filter(col("host").isNotNull())
        .select(
            "host",
            explode(array_distinct(_extract_body_emails())).alias("email"),
            "fetched_at",
        )
    )


def crawl_emails(external_links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find the e-mails reachable within each link's site, with the minimum ``hops`` to each."""
    page = pages.extract_text_and_links("html", landing_url())
    parsed_pages = materialize(
        current_pages(
            fetches,
            landing_host=coalesce(host(landing_url()), lit("")),
            links=array_distinct(page["links"]),
            emails=array_distinct(emails_in(page["body_text"])),
        )
    )
    seed_pages = parsed_pages.join(external_links.toDF("url").distinct(), "url").select(
        "landing_host", "url"
    )
    # A page belongs to both its host after redirects, where a crawl may start, and the host of
    # its requested URL, from which a crawl may reach it.
    sites = array_distinct(array_compact(array("landing_host", host("url"))))
    site_pages = parsed_pages.withColumn("site", explode(sites))
    edges = site_pages.select("site", "url", explode("links").alias("link"))
    nearest_emails = find_nearest_marks(
        edges.filter(host("link") == col("site")),
        seed_pages,
        site_pages.select("site", "url", explode("emails")),
    )
    return nearest_emails.toDF("external_link", "email", "hops", "page_url")
