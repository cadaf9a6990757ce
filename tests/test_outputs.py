"""Verify job output files using readers that are independent of the library."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from mainstreet.plans import businesses, harvests, reports
from tests.helpers import collect_rows
from tests.plain_readers import read_csv_rows


def parse_partition_value(partition_dir: Path) -> str:
    return unquote(partition_dir.name.partition("=")[2])


def test_contacts_are_partitioned_by_state_and_sorted(spark, small_dir, tmp_path):
    rows = collect_rows(businesses.contact_list(spark, small_dir, output=str(tmp_path)))
    partition_dirs = sorted(tmp_path.glob("contacts/state=*"))
    written_rows = [
        (parse_partition_value(path), row["email"])
        for path in partition_dirs
        for row in read_csv_rows(path)
    ]
    assert rows and written_rows == sorted((row["state"], row["email"]) for row in rows)


@pytest.mark.parametrize(
    "job", [harvests.category_sample_harvest, harvests.category_full_harvest]
)
def test_category_harvests_partition_output_by_city(spark, small_dir, tmp_path, job):
    rows = collect_rows(job(spark, small_dir, output=str(tmp_path)))
    written_counts = Counter(
        (parse_partition_value(city_dir), row["business name"])
        for city_dir in tmp_path.glob("*/name=*")
        for row in read_csv_rows(city_dir)
    )
    returned_counts = Counter(
        ("{state}_{city}".format(**row), row["business_name"] or "") for row in rows
    )
    assert rows and written_counts == returned_counts


@pytest.mark.parametrize(
    "job, column",
    [(harvests.fetch_frontier, "stage"), (reports.listing_rejects, "reason")],
)
def test_tables_are_partitioned_by_expected_column(
    spark, small_dir, tmp_path, job, column
):
    returned_counts = Counter(
        row[column] for row in collect_rows(job(spark, small_dir, output=str(tmp_path)))
    )
    partition_dirs = tmp_path.glob(f"*/*/{column}=*")
    assert len(returned_counts) > 1
    assert {
        parse_partition_value(path): len(pq.read_table(path)) for path in partition_dirs
    } == returned_counts
