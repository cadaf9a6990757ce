"""Export harvest results to a flat folder of plain files with fixed names."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    left,
    length,
    lit,
    map_keys,
    sort_array,
    split,
    transform,
    url_decode,
    url_encode,
    when,
)

from mainstreet import storage
from mainstreet.fields import CITY_KEY, FIELDS, HEADERS, VISIT_ORDER
from mainstreet.functions.delimited import format_csv_record
from mainstreet.functions.urls import city_file_name
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize
from mainstreet.sources import city_files
from mainstreet.sources.files import (
    stat_files,
    list_files,
    move_files,
    with_contents,
    write_lines,
)

# Lists the published files, one URL-encoded name per line.
MANIFEST = ".published"


class ResultsFolder:
    """An output folder whose files are replaced in place once a run has staged all of them.

    Files from earlier runs that are not overwritten are renamed to ``<name>.superseded-<tag>``.
    Files not written by any run are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.path = storage.qualify_path(spark, folder)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a staging folder and publish its completed files if the block succeeds."""
        path = col("file_path")
        with storage.staging_folder(self.path) as staging:
            yield staging
            staged = list_files(self._spark, staging).filter(
                path.endswith(storage.STAGED_SUFFIX)
            )
            final_path = left(path, length(path) - len(storage.STAGED_SUFFIX))
            written = materialize(staged.select(final_path.alias("file_path")))
            stale = materialize(self._recorded().subtract(written))
            # Record old and new files first, so the next run tracks both if the moves fail midway.
            self._record(written.union(stale))
            move_files(
                written.select(_path_with_suffix(storage.STAGED_SUFFIX), path),
                staging,
                self.path,
            )
        if not stale.isEmpty():
            superseded_path = _path_with_suffix(f".superseded-{uuid4().hex[:8]}")
            move_files(stale.select(path, superseded_path), self.path, self.path)
            self._record(written)

    def city_totals(self, cities: DataFrame) -> DataFrame:
        """Read back each city's file and count ``data_rows`` and ``rows_with_emails``."""
        records = city_files.read_city_records(self._spark, self.path)
        counts = (
            city_files.to_listings(records)
            .groupBy("file_name")
            .agg(
                count("*").alias("data_rows"),
                count_if(col("emails") != "[]").alias("rows_with_emails"),
            )
        )
        expected_files = cities.withColumn(
            "file_name", city_file_name("search_city", "state")
        )
        return expected_files.join(counts, "file_name", "left").fillna(0)

    def _recorded(self) -> DataFrame:
        manifest = with_contents(
            stat_files(self._spark, self.path, [MANIFEST]), self.path
        )
        lines = array_remove(split(col("content").cast("string"), "\n"), "")
        return manifest.select(explode(lines)).select(
            url_decode("col").alias("file_path")
        )

    def _record(self, files: DataFrame) -> None:
        line = concat(url_encode("file_path"), lit("\n"))
        # Add an empty line so the manifest is written even when there are no files.
        lines = files.select(line.alias("line")).union(
            self._spark.range(1).select(lit(""))
        )
        write_lines(lines.withColumn("file_name", lit(MANIFEST)), self.path, ["line"])


def stage_city_files(cities: DataFrame, records: DataFrame, staging: str) -> None:
    """Stage ``<city>_<state>.csv`` for each of the ``cities``, with its records in visit order.

    Each file has the eight standard columns, followed by that city's ``extras`` keys sorted by
    name. A key that collides with a standard header is written as ``<key> (profile)``. The file for
    a city with no records contains only a newline.
    """
    base_headers = list(HEADERS.values())

    def format_header(key: Column) -> Column:
        return when(key.isin(base_headers), concat(key, lit(" (profile)"))).otherwise(
            key
        )

    extra_keys = materialize(
        records.select(*CITY_KEY, explode_outer(map_keys("extras")).alias("key"))
        .groupBy(*CITY_KEY)
        .agg(sort_array(collect_set("key")).alias("keys"))
    )
    file_name = concat(
        city_file_name("search_city", "state"), lit(storage.STAGED_SUFFIX)
    )
    header = format_csv_record(
        concat(lit(base_headers), transform("keys", format_header))
    )
    header_rows = cities.join(extra_keys, CITY_KEY, "left").select(
        file_name.alias("file_name"), coalesce(header, lit("\n")).alias("line")
    )
    values = concat(array(*FIELDS), transform("keys", lambda key: col("extras")[key]))
    data_rows = salted_join(
        records, extra_keys, CITY_KEY, salt_by=["profile_url"]
    ).select(
        file_name.alias("file_name"),
        format_csv_record(values).alias("line"),
        *VISIT_ORDER,
    )
    # Header rows have nulls in the VISIT_ORDER columns, so they sort first.
    write_lines(
        data_rows.unionByName(header_rows, allowMissingColumns=True),
        staging,
        VISIT_ORDER,
    )


def _path_with_suffix(suffix: str) -> Column:
    return concat("file_path", lit(suffix)).alias("suffixed")
