"""Jobs that audit, read and export a harvest's CSV files.

Jobs with an optional input folder default to unpacking the ``city_files`` archive table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mainstreet.fields import CITY_KEY, FIELDS
from mainstreet.functions import urls
from mainstreet.operators import file_audit
from mainstreet.runtime import materialize, resolve_output_folder, scratch_folder
from mainstreet.sources import city_files, dimensions
from mainstreet.sources.commits import save
from mainstreet.sources.files import list_files, unpack
from mainstreet.sources.tables import load

__all__ = [
    "city_file_inventory",
    "city_file_scan",
    "city_file_rejects",
    "city_file_layouts",
    "backup_reconcile",
    "city_file_export",
]


def city_file_inventory(
    spark: SparkSession, data_dir: str, *, harvest_folder: str | None = None
) -> DataFrame:
    """List the cleanup's input files with their state and city, and skipped files with a reason.

    ``harvest_folder`` is the parent folder of ``results/`` and ``backup/``.
    """
    if harvest_folder is None:
        archive = load(spark, data_dir, "city_files")
        harvest_folder = unpack(archive, "file_path", scratch_folder(spark, "harvest"))
    files = list_files(spark, harvest_folder)
    return file_audit.build_inventory(files, dimensions.list_states(spark, data_dir))


def city_file_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    city_folder: str | None = None,
) -> DataFrame:
    """Read city files with varying columns and column order into one table.

    Malformed records are written to ``<output>/quarantine`` with their file, position and reason.
    """
    records = materialize(_read_all_records(spark, data_dir, city_folder))
    save(
        city_files.get_malformed_records(records),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    return city_files.to_listings(records)


def city_file_rejects(
    spark: SparkSession, data_dir: str, *, city_folder: str | None = None
) -> DataFrame:
    """Validate city files before cleanup and return the malformed records with their reasons."""
    return city_files.get_malformed_records(
        _read_all_records(spark, data_dir, city_folder)
    ).drop("cells")


def city_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived files' distinct header layouts and the report fields missing from each."""
    return file_audit.summarize_header_layouts(load(spark, data_dir, "city_files"))


def backup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived results with their backup to find missing, stale and duplicate files."""
    return file_audit.reconcile_backup(load(spark, data_dir, "city_files"))


def city_file_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the listings to ``<output>/cities`` as CSV partitioned by city, and read them back.

    Partitions for cities that are not in the listings are left unchanged.
    """
    folder = f"{resolve_output_folder(spark, output)}/cities"
    listings = load(spark, data_dir, "listings")
    city_files.write_city_files(listings, folder, ["source_file", "row_pos"])
    exported = city_files.to_listings(
        city_files.read_city_records(spark, folder), null_tokens=[""]
    )
    file_name = urls.city_file_name("search_city", "state")
    return exported.select(file_name.alias("output_name"), *CITY_KEY, *FIELDS)


def load_archived_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results folder's archived files, adding each base name as ``file_name``."""
    files = load(spark, data_dir, "city_files").filter(
        file_audit.is_directly_in_folder(file_audit.RESULTS_FOLDER)
    )
    return files.withColumn("file_name", urls.file_name(col("file_path")))


def unpack_results(spark: SparkSession, data_dir: str) -> str:
    return unpack(
        load_archived_results(spark, data_dir),
        "file_name",
        scratch_folder(spark, "results"),
    )


def _read_all_records(
    spark: SparkSession, data_dir: str, city_folder: str | None
) -> DataFrame:
    folder = city_folder or unpack_results(spark, data_dir)
    return city_files.read_city_records(
        spark, folder, dimensions.list_states(spark, data_dir)
    )
