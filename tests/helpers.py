"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainstreet.sources.commits import CommitLog, SnapshotTable
from mainstreet.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = collect_rows(df.select(*columns or "*"))
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [*map(_null_safe_sort_key, row)],
    )


def _null_safe_sort_key(value):
    return (value is None, value)


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing only the columns of ``actual``."""

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(_round_if_float(row[name]) for name in columns) for row in rows
        )

    columns = actual.columns
    actual_counts = to_multiset(collect_rows(actual))
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{columns}\n{len(unexpected)} unexpected: {unexpected[:3]}\n"
            f"{len(missing)} missing: {missing[:3]}"
        )


def _round_if_float(value):
    return round(value, 9) if isinstance(value, float) else value


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name; missing values are null."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_snapshot(spark: SparkSession, table_dir: Path | str) -> DataFrame:
    return SnapshotTable(spark, str(table_dir)).read()


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on a fixed Monday."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def listing(listing_id: int, **values) -> dict:
    """Build a valid synthetic listing, with ``values`` overriding the defaults."""
    return {
        "listing_id": listing_id,
        "state": "nj",
        "search_city": "sampleton",
        "source_file": "sampleton_nj.csv",
        "row_pos": listing_id,
        "profile_url": f"p{listing_id}",
        "business_name": f"Shop {listing_id}",
        "address": f"{listing_id} Elm St Sampleton, NJ 07001",
        "harvested_at": timestamp_at(),
        "loaded_at": timestamp_at(),
    } | values


def make_fetch(
    fetch_id: int, url: str, html: str | None, hours: float = 0, **values
) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "html": html,
        "fetched_at": timestamp_at(hours),
    } | values


def make_card(
    card_id: int, profile_url: str | None, hours: float = 0, **values
) -> dict:
    return {
        "card_id": card_id,
        "state": "nj",
        "search_city": "sampleton",
        "city_pos": 0,
        "industry": "Retail",
        "industry_pos": 0,
        "card_pos": 0,
        "profile_url": profile_url,
        "seen_at": timestamp_at(hours),
        "logged_at": timestamp_at(hours),
    } | values


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash after a batch is written to ``table`` but before its commit."""
    original_commit = CommitLog.commit
    commit_counter = count()

    def commit_or_crash(log: CommitLog, batch: str, *state) -> None:
        if (
            log.folder.endswith(table)
            and batch != "create"
            and next(commit_counter) == after
        ):
            raise SimulatedCrash("stopped on purpose")
        original_commit(log, batch, *state)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(CommitLog, "commit", commit_or_crash)
        yield
