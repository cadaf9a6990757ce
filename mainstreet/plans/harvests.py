"""Jobs that transform fetched pages into business records and per-city CSV files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, lower

from mainstreet.fields import DETAIL_CLASSES, PROFILE_KEY
from mainstreet.operators import harvest, pages, searches, websites
from mainstreet.operators.directory import Directory
from mainstreet.operators.skew import salted_join
from mainstreet.plans.defaults import COUNTRY, PROFILES_PER_SEARCH, SITE_ROOT
from mainstreet.plans.planning import keyword_search_plan, plan_searches
from mainstreet.runtime import materialize, resolve_output_folder
from mainstreet.sources import dimensions
from mainstreet.sources.city_files import write_csv
from mainstreet.sources.commits import save
from mainstreet.sources.harvest_folder import HarvestFolder
from mainstreet.sources.tables import load

__all__ = [
    "directory_harvest",
    "targeted_harvest",
    "harvest_resume",
    "fetch_frontier",
    "harvest_outcomes",
    "keyword_sample_harvest",
    "category_sample_harvest",
    "category_full_harvest",
]


def directory_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
    states: Sequence[str] | None = None,
    waves: int = 1,
) -> DataFrame:
    """Run the full harvest, deduplicating businesses per state and adding their website emails.

    Covers the states named in the workbooks, optionally filtered by ``states``, and writes one
    CSV output per city to ``<output>/cities``. Cities are committed in ``waves`` batches; a rerun
    with the same ``output`` searches only the unfinished cities.
    """
    folder = resolve_output_folder(spark, output)
    directory = Directory(load(spark, data_dir, "directory_pages"))
    plan = plan_searches(
        spark, data_dir, directory, folder, workbooks, site_root, country, states
    )
    return _harvest_unfinished(
        data_dir, directory, plan, HarvestFolder(spark, folder), waves
    )


def targeted_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    states: Sequence[str] = ("ca",),
    industries: Sequence[str] = ("Transportation", "Logistics"),
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Harvest only the selected states and industries, without a workbook.

    Each selection is written to its own folder, such as ``<output>/ca_transportation_logistics``.
    """
    terms = searches.select_industries(
        dimensions.load_industries(spark, data_dir), industries
    )
    state_codes = sorted({state.lower() for state in states})
    name_parts = [*state_codes, *(term.name.lower() for term in terms)]
    folder_name = "_".join(re.sub(r"\W+", "-", part) for part in name_parts)
    store = HarvestFolder(
        spark, f"{resolve_output_folder(spark, output)}/{folder_name}"
    )
    directory = Directory(load(spark, data_dir, "directory_pages"))
    cities = materialize(searches.get_listed_cities(directory.city_links(), site_root))
    target_states = spark.range(1).select(explode(lit(state_codes)).alias("state"))
    plan = searches.build_search_plan(cities, target_states, terms, site_root)
    return _harvest_unfinished(data_dir, directory, plan, store)


def harvest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Resume an interrupted harvest from its visited set and return the newly added records.

    The ``visited_profiles`` table seeds ``<output>/visited`` once and new visits are appended,
    so resuming again adds no records.
    """
    folder = resolve_output_folder(spark, output)
    store = HarvestFolder(spark, folder)
    store.visited.add(
        load(spark, data_dir, "visited_profiles").select(*PROFILE_KEY), "imported"
    )
    directory = Directory(load(spark, data_dir, "directory_pages"))
    plan = plan_searches(
        spark, data_dir, directory, folder, workbooks, site_root, country
    )
    _harvest_waves(data_dir, directory, [materialize(plan)], store)
    return store.records.last_batch().select(*harvest.RECORD_COLUMNS)


def fetch_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Build the crawl frontier: URLs that the harvest needs but has no fetched page for.

    Written to ``<output>/frontier``, partitioned by stage: search, profile, website or contact.
    """
    folder = resolve_output_folder(spark, output)
    directory_fetches = load(spark, data_dir, "directory_pages")
    website_fetches = load(spark, data_dir, "website_pages")
    directory = Directory(directory_fetches)
    plan = materialize(
        plan_searches(spark, data_dir, directory, folder, workbooks, site_root, country)
    )
    visits = harvest.profiles_to_visit(plan, directory)
    businesses = harvest.read_profiles(visits, directory)
    sites = materialize(businesses.select(col("external_link").alias("url")).distinct())
    contact_links = websites.extract_contact_links(website_fetches, sites).join(
        sites, "url"
    )

    missing_directory_pages = pages.find_missing_pages(
        directory_fetches,
        search=plan.select("search_url"),
        profile=visits.select("profile_url"),
    )
    missing_website_pages = pages.find_missing_pages(
        website_fetches, website=sites, contact=contact_links.select("contact_url")
    )
    return save(
        missing_directory_pages.union(missing_website_pages),
        f"{folder}/frontier",
        "stage",
    )


def harvest_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Classify each business's harvest outcome to explain blank records and missing emails.

    Processing ends at the profile (``no_profile``, ``no_details``, ``no_website``), the website
    (``website_missing``, ``found_on_website``, ``no_contact_link``) or the contact page
    (``contact_missing``, ``found_on_contact``, ``no_emails``).
    """
    directory_fetches = load(spark, data_dir, "directory_pages")
    directory = Directory(directory_fetches)
    plan = plan_searches(
        spark, data_dir, directory, None, workbooks, site_root, country
    )
    visits = harvest.profiles_to_visit(materialize(plan), directory)
    businesses = harvest.read_profiles(visits, directory)
    return harvest.get_harvest_outcomes(
        businesses, directory_fetches, load(spark, data_dir, "website_pages")
    )


def keyword_sample_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    profiles: int = PROFILES_PER_SEARCH,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Harvest a sample: the first ``profiles`` results of each search in the keyword sheets.

    Skips deduplication and email extraction. Writes CSV to
    ``<output>/keyword_sample/name=<state>_<city>``.
    """
    plan = keyword_search_plan(spark, data_dir, site_root=site_root, country=country)
    directory = Directory(load(spark, data_dir, "directory_pages"))
    rows = harvest.join_result_cards(
        plan, "search_url", directory, profiles, link_as_text=True
    )
    order = ["source_file", "city_row", "industry_row", "card_pos"]
    folder = f"{resolve_output_folder(spark, output)}/keyword_sample"
    rows = _write_by_name(rows, folder, lower("city"), order, "industry")
    return rows.select(
        *order, "state", "city", "industry", "profile_url", *DETAIL_CLASSES
    )


def category_sample_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    profiles: int = PROFILES_PER_SEARCH,
) -> DataFrame:
    """Run a smoke test on the first category of each home page's first city.

    Writes the first ``profiles`` results as CSV to ``<output>/category_sample/name=<state>_<city>``.
    """
    directory = Directory(load(spark, data_dir, "directory_pages"))
    cities = materialize(directory.city_links().filter(col("link_pos") == 0))
    categories = directory.category_links(cities.select("city_url"))
    first_categories = categories.filter(col("category_pos") == 0)
    city_categories = salted_join(
        cities, first_categories, ["city_url"], salt_by=["home_url"]
    )
    rows = harvest.join_result_cards(
        city_categories, "category_url", directory, profiles, link_as_text=True
    )
    order = ["home_url", "card_pos"]
    folder = f"{resolve_output_folder(spark, output)}/category_sample"
    rows = _write_by_name(rows, folder, col("city"), order)
    return rows.select(
        *order, "state", "city", "category_url", "profile_url", *DETAIL_CLASSES
    )


def category_full_harvest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Harvest all profiles in each city's popular categories, without using keywords.

    Writes CSV to ``<output>/category_harvest/name=<state>_<city>``.
    """
    directory = Directory(load(spark, data_dir, "directory_pages"))
    cities = directory.city_links().select("city_url", "state", "city").distinct()
    city_categories = cities.join(directory.category_links(), "city_url")
    rows = harvest.join_result_cards(city_categories, "category_url", directory)
    order = ["city_url", "category_pos", "card_pos"]
    folder = f"{resolve_output_folder(spark, output)}/category_harvest"
    rows = _write_by_name(rows, folder, col("city"), order)
    return rows.select(
        *order, "state", "city", "category_url", "profile_url", *DETAIL_CLASSES
    )


def _harvest_unfinished(
    data_dir: str,
    directory: Directory,
    plan: DataFrame,
    store: HarvestFolder,
    waves: int = 1,
) -> DataFrame:
    """Harvest the unfinished cities in ``plan`` and return the stored records for its states."""
    plan = materialize(plan)
    pending = (
        materialize(store.unfinished(plan)) if store.finished_cities.exists() else plan
    )
    if pending is plan or not pending.isEmpty():
        _harvest_waves(
            data_dir, directory, searches.split_into_waves(pending, waves), store
        )
    states = plan.select("state").distinct()
    return (
        store.records.read()
        .join(states, "state", "left_semi")
        .select(*harvest.RECORD_COLUMNS)
    )


def _harvest_waves(
    data_dir: str,
    directory: Directory,
    waves: Sequence[DataFrame],
    store: HarvestFolder,
) -> None:
    """Run each batch of searches and save the profiles not yet visited for their state."""
    store.recover()
    for wave in waves:
        visited = store.visited.read() if store.visited.exists() else None
        visits = harvest.profiles_to_visit(wave, directory, visited)
        businesses = materialize(harvest.read_profiles(visits, directory))
        website_fetches = load(wave.sparkSession, data_dir, "website_pages")
        store.save(harvest.with_emails(businesses, website_fetches), wave)


def _write_by_name(
    rows: DataFrame,
    folder: str,
    city: Column,
    order: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    rows = materialize(rows)
    named_rows = rows.withColumn("name", concat("state", lit("_"), city))
    write_csv(
        named_rows, folder, ["name"], order, [*DETAIL_CLASSES, *extra_columns, "extras"]
    )
    return rows
