"""Jobs that clean records and publish them by state, as tables and as highlighted workbooks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, when

from mainstreet.fields import (
    CITY_KEY,
    FIELDS,
    HEADERS,
    PLACE_FIELDS,
    PROFILE_KEY,
    VISIT_ORDER,
)
from mainstreet.operators import cleanup, harvest, zip_codes
from mainstreet.operators.directory import Directory
from mainstreet.operators.stores import ReportStore
from mainstreet.plans.city_files import unpack_results
from mainstreet.plans.defaults import COUNTRY, REPORT_STATES, SITE_ROOT, ZIP_ROOT
from mainstreet.plans.harvests import directory_harvest
from mainstreet.plans.planning import plan_searches
from mainstreet.runtime import run_concurrently, materialize, resolve_output_folder
from mainstreet.sources import city_files, dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.harvest_folder import HarvestFolder
from mainstreet.sources.results_folder import ResultsFolder, stage_city_files
from mainstreet.sources.tables import load
from mainstreet.sources.workbooks import (
    MAX_SHEET_ROWS,
    StateWorkbooks,
    read_state_sheets,
    count_sheet_rows,
    stage_workbooks,
)

__all__ = [
    "state_report",
    "state_report_zip5",
    "listing_rejects",
    "state_workbook_export",
    "state_cleanup_report",
    "state_cleanup_keep_extras",
    "harvest_to_report",
    "results_folder_publish",
]

# Advertising columns to drop from each state's full-width workbook.
ADVERT_COLUMNS = {
    "nj": ("teaser",),
    "ny": ("teaser", "bullets-container"),
    "tx": ("teaser",),
}

# Column name -> heading in a state workbook.
WORKBOOK_HEADINGS = HEADERS | {name: name for name in PLACE_FIELDS}

_FLAG_COLUMNS = ["is_duplicate", "address_rank"]
_FILE_ORDER = ["file_name", "row_pos"]
_SOURCE_ORDER = ["source_file", "row_pos"]


def state_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean all states' listings: add city and county, flag duplicates and rank addresses.

    The ``<output>/state_report`` table is partitioned by state and sorted by address. A rerun
    overwrites only the partitions it has listings for. Returns the full stored report.
    """
    store = ReportStore(spark, f"{resolve_output_folder(spark, output)}/state_report")
    store.build(load(spark, data_dir, "listings"), load(spark, data_dir, "zip_places"))
    return store.read()


def state_report_zip5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state report, joining on the five-digit ZIP to retain ZIP+4 addresses."""
    listings = load(spark, data_dir, "listings")
    places = load(spark, data_dir, "zip_places")
    rows = cleanup.located(listings, places, by_zip5=True).select(
        "listing_id",
        "state",
        "business_name",
        "address",
        "zip_code",
        "zip5",
        "city",
        "county",
    )
    return cleanup.flag_duplicates_by_count(rows, ["listing_id"])


def listing_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the listings dropped from the state report, with their rejection reasons.

    The full records are written to ``<output>/rejected_listings``, partitioned by reason.
    """
    listings = load(spark, data_dir, "listings")
    places = load(spark, data_dir, "zip_places")
    rejected = cleanup.get_rejected_listings(listings, places)
    saved_rejects = save(
        rejected, f"{resolve_output_folder(spark, output)}/rejected_listings", "reason"
    )
    return saved_rejects.select(
        "listing_id", "state", "zip_code", "reason", "zip_state"
    )


def state_workbook_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rows_per_workbook: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Publish the state report to ``<output>/workbooks`` and read it back."""
    listings = load(spark, data_dir, "listings").select(
        "state", *_SOURCE_ORDER, *FIELDS
    )
    rows = cleanup.located(listings, load(spark, data_dir, "zip_places"))
    workbooks = _publish(
        rows,
        resolve_output_folder(spark, output),
        _SOURCE_ORDER,
        None,
        rows_per_workbook,
    )
    return workbooks.read(WORKBOOK_HEADINGS)


def state_cleanup_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    city_folder: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    zip_root: str = ZIP_ROOT,
    rows_per_workbook: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Run the full cleanup, building one workbook per state from city CSVs and ZIP list pages.

    Each ``<state>_final.xlsx`` under ``<output>/workbooks`` is sorted by address, with duplicate
    addresses highlighted in yellow. Malformed records are written to ``<output>/quarantine``.
    If ``city_folder`` is omitted, the ``city_files`` archive table is unpacked and read.
    """
    folder = resolve_output_folder(spark, output)
    records, places = _read_inputs(
        spark, data_dir, city_folder, folder, states, zip_root
    )
    report = materialize(
        cleanup.report(city_files.to_listings(records), places, _FILE_ORDER)
    )
    _publish(report, folder, _FILE_ORDER, states, rows_per_workbook)
    return report.select("state", *_FILE_ORDER, *WORKBOOK_HEADINGS, *_FLAG_COLUMNS)


def state_cleanup_keep_extras(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    city_folder: str | None = None,
    drop: Mapping[str, Sequence[str]] = ADVERT_COLUMNS,
    zip_root: str = ZIP_ROOT,
) -> DataFrame:
    """Run the cleanup, keeping all city file columns except those in ``drop``.

    The keys of ``drop`` are the states to clean. The ``extras`` output column holds the retained
    values outside the eight standard fields, as ``header=value`` pairs delimited by ``|``.
    """
    folder = resolve_output_folder(spark, output)
    records, places = _read_inputs(
        spark, data_dir, city_folder, folder, list(drop), zip_root
    )
    listings = city_files.to_full_width_listings(records, drop)
    report = materialize(cleanup.report(listings, places, _FILE_ORDER))
    StateWorkbooks(spark, f"{folder}/workbooks").publish(
        cleanup.with_sheet_position(report, _FILE_ORDER),
        headers=concat("columns", lit(PLACE_FIELDS)),
        cells=concat("values", array(*PLACE_FIELDS)),
        highlight=col("is_duplicate"),
        covers=list(drop),
    )
    output_columns = [
        "state",
        *_FILE_ORDER,
        "business_name",
        "address",
        *PLACE_FIELDS,
        "is_duplicate",
    ]
    return report.select(*output_columns, city_files.format_extras().alias("extras"))


def harvest_to_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
    zip_root: str = ZIP_ROOT,
) -> DataFrame:
    """Run the harvest and cleanup end to end, from fetched pages to city files to workbooks.

    The cleanup reads the files written by the harvest. A rerun with the same ``output`` keeps
    the finished cities and resumes with the rest.
    """
    folder = resolve_output_folder(spark, output)
    directory_harvest(
        spark,
        data_dir,
        output=folder,
        workbooks=workbooks,
        site_root=site_root,
        country=country,
        states=states,
    )
    city_folder = HarvestFolder(spark, folder).city_files
    records, places = _read_inputs(
        spark, data_dir, city_folder, folder, states, zip_root
    )
    listings = city_files.to_listings(
        records, profile_url=city_files.get_cell("profile_url", ())
    )
    report = materialize(cleanup.report(listings, places, _FILE_ORDER))
    _publish(report, folder, _FILE_ORDER, states)
    return report.select(
        *PROFILE_KEY, "search_city", *WORKBOOK_HEADINGS, *_FLAG_COLUMNS
    )


def results_folder_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
    zip_root: str = ZIP_ROOT,
    rows_per_workbook: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Publish a harvest to one flat folder, then read it back and return row counts per file.

    Writes ``<city>_<state>.csv`` to ``output`` for every searched city, even those without rows,
    and ``<state>_final.xlsx`` for each of the ``states`` that has report rows. A rerun repeats
    the full harvest and overwrites the files in place.
    """
    directory = Directory(load(spark, data_dir, "directory_pages"))

    def run_harvest() -> tuple[DataFrame, DataFrame]:
        plan = plan_searches(
            spark, data_dir, directory, None, workbooks, site_root, country
        )
        visits = harvest.profiles_to_visit(plan := materialize(plan), directory)
        businesses = materialize(harvest.read_profiles(visits, directory))
        enriched = harvest.with_emails(
            businesses, load(spark, data_dir, "website_pages")
        )
        return plan.select(*CITY_KEY).distinct(), materialize(enriched)

    (cities, records), places = run_concurrently(
        spark, run_harvest, lambda: _read_places(spark, data_dir, states, zip_root)
    )
    order = ["search_city", *VISIT_ORDER]
    listings = records.select("state", *order, *city_files.nullify_tokens(FIELDS))
    report = cleanup.with_sheet_position(cleanup.located(listings, places), order)
    results = ResultsFolder(spark, resolve_output_folder(spark, output))
    with results.publishing() as staging:
        _, workbook_names = run_concurrently(
            spark,
            lambda: stage_city_files(cities, records, staging),
            lambda: stage_workbooks(
                report, staging, *_sheet_layout(), rows_per_workbook
            ),
        )

    workbook_paths = [f"{results.path}/{name}" for name in sorted(workbook_names)]
    report_totals = count_sheet_rows(
        read_state_sheets(spark, workbook_paths, WORKBOOK_HEADINGS)
    )
    totals = results.city_totals(cities).unionByName(
        report_totals, allowMissingColumns=True
    )
    file_kind = (
        when(col("search_city").isNull(), "report").otherwise("city").alias("kind")
    )
    count_columns = ["data_rows", "rows_with_emails", "yellow_rows"]
    return materialize(totals.select("file_name", file_kind, *CITY_KEY, *count_columns))


def _read_inputs(
    spark: SparkSession,
    data_dir: str,
    city_folder: str | None,
    folder: str,
    states: Sequence[str],
    zip_root: str,
) -> list[DataFrame]:
    """Read the CSV records and ZIP lookup table for ``states``, quarantining malformed records."""

    def read_records() -> DataFrame:
        source_folder = city_folder or unpack_results(spark, data_dir)
        records = materialize(
            city_files.read_city_records(spark, source_folder, states)
        )
        save(city_files.get_malformed_records(records), f"{folder}/quarantine")
        return records

    return run_concurrently(
        spark, read_records, lambda: _read_places(spark, data_dir, states, zip_root)
    )


def _read_places(
    spark: SparkSession, data_dir: str, states: Sequence[str], zip_root: str
) -> DataFrame:
    state_codes = dimensions.state_codes(spark, data_dir).filter(
        col("state").isin(*states)
    )
    return materialize(
        zip_codes.parse_zip_pages(
            state_codes, load(spark, data_dir, "zip_pages"), zip_root
        )
    )


def _sheet_layout() -> tuple[Column, Column, Column]:
    """Return the header, cell and highlight column expressions for a state workbook."""
    headers = lit(list(WORKBOOK_HEADINGS.values()))
    return headers, array(*WORKBOOK_HEADINGS), col("is_duplicate")


def _publish(
    report: DataFrame,
    folder: str,
    source_order: Sequence[str],
    covers: Sequence[str] | None,
    rows_per_workbook: int = MAX_SHEET_ROWS,
) -> StateWorkbooks:
    workbooks = StateWorkbooks(report.sparkSession, f"{folder}/workbooks")
    rows = cleanup.with_sheet_position(report, source_order)
    workbooks.publish(rows, *_sheet_layout(), covers, rows_per_workbook)
    return workbooks
