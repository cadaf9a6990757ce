"""Jobs that parse fetched pages into tables. Each uses a URL's latest fetch that returned HTML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from mainstreet.functions.contacts import format_email_list
from mainstreet.operators import directory, websites, zip_codes
from mainstreet.plans.defaults import ZIP_ROOT
from mainstreet.runtime import resolve_output_folder
from mainstreet.sources import dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.tables import load

__all__ = [
    "city_links",
    "category_links",
    "profile_links",
    "profile_fields",
    "profile_records",
    "profile_field_census",
    "website_body_text",
    "website_links",
    "contact_links",
    "page_emails",
    "harvest_emails",
    "site_email_crawl",
    "shared_emails",
    "zip_dimension",
]


def city_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city links from directory home pages in page order, parsed into state and city."""
    return _load_directory(spark, data_dir).city_links()


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the popular category links from each city page."""
    return _load_directory(spark, data_dir).category_links()


def profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the profile links from each results page in card order."""
    return _load_directory(spark, data_dir).cards()


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each profile's details as fields named by CSS class, without a fixed field list."""
    return directory.profile_fields(_load_directory(spark, data_dir).profiles())


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile page into one fixed-schema business record."""
    return directory.profile_records(_load_directory(spark, data_dir).profiles())


def profile_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles that contain each field, to detect changes in the site's markup."""
    return directory.count_profiles_by_field(profile_fields(spark, data_dir))


def website_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each business web page."""
    return websites.extract_body_texts(load(spark, data_dir, "website_pages"))


def website_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each business web page as absolute URLs."""
    return websites.links(load(spark, data_dir, "website_pages"))


def contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's first contact link and flag whether its target has been fetched."""
    return websites.contact_links(load(spark, data_dir, "website_pages"))


def page_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract email addresses per web page, so that each can be traced to its source."""
    return websites.page_emails(load(spark, data_dir, "website_pages"))


def harvest_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the emails from each listing's website and its linked contact page."""
    listings = load(spark, data_dir, "listings")
    fetches = load(spark, data_dir, "website_pages")
    site_emails = websites.site_emails(fetches, listings.select("external_link"))
    return websites.with_site_emails(
        listings, site_emails, salt_by=["listing_id"]
    ).select(
        "listing_id",
        "contact_url",
        format_email_list("site_emails").alias("emails"),
        size("site_emails").alias("email_count"),
    )


def site_email_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each listed website's internal links to any depth for emails that one hop misses."""
    links = load(spark, data_dir, "listings").select("external_link")
    return websites.crawl_emails(links, load(spark, data_dir, "website_pages"))


def shared_emails(
    spark: SparkSession, data_dir: str, *, min_hosts: int = 3
) -> DataFrame:
    """Find emails shared by many unrelated sites, e.g. from site builders or parked domains."""
    return websites.shared_emails(load(spark, data_dir, "website_pages"), min_hosts)


def zip_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    zip_root: str = ZIP_ROOT,
) -> DataFrame:
    """Build the ZIP, city and county lookup table from each state's ZIP list page.

    Writes ``<output>/zip_dimension``, and ``<output>/states_without_zips`` for the states whose
    page is missing or has no rows.
    """
    folder = resolve_output_folder(spark, output)
    state_codes = dimensions.state_codes(spark, data_dir)
    places = zip_codes.parse_zip_pages(
        state_codes, load(spark, data_dir, "zip_pages"), zip_root
    )
    places = save(places, f"{folder}/zip_dimension")
    save(
        zip_codes.find_states_without_rows(state_codes, places),
        f"{folder}/states_without_zips",
    )
    return places


def _load_directory(spark: SparkSession, data_dir: str) -> directory.Directory:
    return directory.Directory(load(spark, data_dir, "directory_pages"))
