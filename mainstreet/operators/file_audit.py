"""Audit saved city files: ingestion status, header drift and backup reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    when,
)

from mainstreet.fields import HEADERS
from mainstreet.functions import delimited, urls
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize
from mainstreet.sources.city_files import MAX_EMPTY_BYTES, parse_file_name

RESULTS_FOLDER = "results"
BACKUP_FOLDER = "backup"


def is_directly_in_folder(folder: str) -> Column:
    return col("file_path") == concat(lit(f"{folder}/"), urls.file_name("file_path"))


def build_inventory(files: DataFrame, states: list[str]) -> DataFrame:
    """Return each file's state, city and status: read by cleanup, or the reason it is skipped."""
    name = urls.file_name("file_path")
    parsed_name = when(
        parse_file_name(name)["state"].isin(*states), parse_file_name(name)
    )
    status = (
        when(~is_directly_in_folder(RESULTS_FOLDER), "other_folder")
        .when(parsed_name.isNull(), "other_name")
        .when(col("size_bytes") <= MAX_EMPTY_BYTES, "empty")
        .otherwise("read")
    )
    return files.select(
        "file_path",
        name.alias("file_name"),
        parsed_name["state"].alias("state"),
        parsed_name["search_city"].alias("search_city"),
        "size_bytes",
        status.alias("status"),
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return one row per distinct header line, with its missing report fields and extra columns."""
    first_line = regexp_extract("content", "\\A\ufeff?([^\n]*?)(\r?\n|\\z)", 1)
    columns = delimited.parse_csv_record("header")
    expected = lit(list(HEADERS.values()))

    def join_sorted(names: Column) -> Column:
        return array_join(sort_array(names), "|")

    return (
        files.filter(col("file_path").endswith(".csv"))
        .filter(octet_length("content") > MAX_EMPTY_BYTES)
        .groupBy(first_line.alias("header"))
        .agg(count("*").alias("files"), F.min("file_path").alias("first_file"))
        .withColumns(
            {
                "column_count": size(columns),
                "missing_fields": join_sorted(array_except(expected, columns)),
                "extra_fields": join_sorted(array_except(columns, expected)),
            }
        )
    )


def reconcile_backup(files: DataFrame) -> DataFrame:
    """Compare the results and backup folders by file name. Only SHA-256 digests are shuffled."""
    summary = {
        "bytes": octet_length("content").cast("bigint"),
        "digest": sha2("content", 256),
    }
    file_stats = materialize(
        files.filter(
            is_directly_in_folder(RESULTS_FOLDER) | is_directly_in_folder(BACKUP_FOLDER)
        )
        .groupBy(urls.file_name("file_path").alias("file_name"))
        .agg(
            *(
                F.max(when(is_directly_in_folder(folder), value)).alias(
                    f"{folder}_{name}"
                )
                for folder in (RESULTS_FOLDER, BACKUP_FOLDER)
                for name, value in summary.items()
            )
        )
    )
    duplicate_counts = (
        file_stats.filter(col("results_bytes") > MAX_EMPTY_BYTES)
        .groupBy("results_digest")
        .agg((count("*") - 1).alias("copies"))
        .filter(col("copies") > 0)
    )
    status = (
        when(col("backup_digest").isNull(), "results_only")
        .when(col("results_digest").isNull(), "backup_only")
        .when(col("results_digest") == col("backup_digest"), "same")
        .otherwise("different")
    )
    return (
        salted_join(
            file_stats,
            duplicate_counts,
            ["results_digest"],
            "left",
            salt_by=["file_name"],
        )
        .select(
            "file_name",
            status.alias("status"),
            "results_bytes",
            "backup_bytes",
            "copies",
        )
        .fillna({"copies": 0})
    )
