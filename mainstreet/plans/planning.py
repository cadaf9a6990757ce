"""Jobs that read keyword sheets and build search plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mainstreet.operators import keywords, searches
from mainstreet.operators.directory import Directory
from mainstreet.plans.defaults import COUNTRY, SITE_ROOT
from mainstreet.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    scratch_folder,
)
from mainstreet.sources import dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.files import unpack
from mainstreet.sources.tables import load
from mainstreet.sources.workbooks import read_keyword_workbooks

__all__ = [
    "workbook_scan",
    "distinct_states",
    "search_plan",
    "keyword_fill",
    "state_keyword_lists",
    "keyword_search_plan",
    "keyword_sheet_audit",
]


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
) -> DataFrame:
    """Read XLSX keyword workbooks into rows tagged with their source file and position.

    ``workbooks`` is a file or a folder; by default the ``keyword_workbooks`` table is unpacked.
    Files that cannot be read are listed in ``<output>/unreadable_workbooks``.
    """
    rows, unreadable = _read_workbooks(spark, data_dir, workbooks)
    save(unreadable, f"{resolve_output_folder(spark, output)}/unreadable_workbooks")
    return rows


def distinct_states(
    spark: SparkSession,
    data_dir: str,
    *,
    workbooks: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Return the distinct states named in the workbooks. Unknown names have a null state code."""
    rows, _ = _read_workbooks(spark, data_dir, workbooks)
    return _get_named_states(rows, data_dir, country).orderBy("state_name")


def search_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Build an ordered plan with one search per city and industry for the workbooks' states.

    Unreadable workbooks, unknown state names and malformed city links do not fail the job; they
    are listed in ``<output>/planning_problems``.
    """
    directory = Directory(load(spark, data_dir, "directory_pages"))
    folder = resolve_output_folder(spark, output)
    return plan_searches(
        spark, data_dir, directory, folder, workbooks, site_root, country
    )


def keyword_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the merged country and state cells in the keyword sheets."""
    return keywords.fill_merged_cells(load(spark, data_dir, "keyword_rows"))


def state_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect cities and industries per sheet, country and state, preserving sheet order."""
    return keywords.aggregate_state_lists(keyword_fill(spark, data_dir))


def keyword_search_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
) -> DataFrame:
    """Build one search per city and industry pair that a sheet lists under the same state."""
    state_codes = dimensions.state_codes(spark, data_dir)
    return keywords.build_sheet_searches(
        keyword_fill(spark, data_dir), state_codes, country, site_root
    )


def keyword_sheet_audit(
    spark: SparkSession, data_dir: str, *, country: str = COUNTRY
) -> DataFrame:
    """Find sheet rows that a harvest would drop, fail on or search twice.

    ``unplaced`` rows precede any country or state, ``unknown_state`` names have no code, a
    ``carried_state`` is forward-filled into another country, and a ``repeated_city`` is a duplicate.
    """
    state_codes = dimensions.state_codes(spark, data_dir)
    return keywords.audit_keyword_rows(
        load(spark, data_dir, "keyword_rows"), state_codes, country
    )


def plan_searches(
    spark: SparkSession,
    data_dir: str,
    directory: Directory,
    folder: str | None = None,
    workbooks: str | None = None,
    site_root: str = SITE_ROOT,
    country: str = COUNTRY,
    only_states: Sequence[str] | None = None,
) -> DataFrame:
    """Build the search plan for a harvest job. Problems are saved under ``folder``, if given."""

    def read_states() -> tuple[DataFrame, DataFrame]:
        rows, unreadable = _read_workbooks(spark, data_dir, workbooks)
        return materialize(_get_named_states(rows, data_dir, country)), unreadable

    (states, unreadable), cities, industries = run_concurrently(
        spark,
        read_states,
        lambda: materialize(
            searches.get_listed_cities(directory.city_links(), site_root)
        ),
        lambda: dimensions.load_industries(spark, data_dir),
    )
    if folder:
        save(
            searches.find_planning_problems(unreadable, states, cities),
            f"{folder}/planning_problems",
        )
    if only_states is not None:
        states = states.filter(col("state").isin(*only_states))
    return searches.build_search_plan(cities, states, industries, site_root)


def _get_named_states(
    workbook_rows: DataFrame, data_dir: str, country: str
) -> DataFrame:
    filled_rows = keywords.fill_merged_cells(
        workbook_rows.withColumnRenamed("file_name", "source_file")
    )
    state_codes = dimensions.state_codes(workbook_rows.sparkSession, data_dir)
    return keywords.resolve_state_names(filled_rows, state_codes, country)


def _read_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    if folder is None:
        archive = load(spark, data_dir, "keyword_workbooks")
        folder = unpack(archive, "file_name", scratch_folder(spark, "workbooks"))
    return read_keyword_workbooks(spark, folder)
