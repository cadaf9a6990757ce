"""Compare the full output of every job with an exact result against a SQL or Python reference."""

from functools import partial

import pytest

from mainstreet.cli import get_jobs
from mainstreet.operators.components import components
from mainstreet.plans import load_sql_statements
from tests.by_hand import ReferenceImplementation
from tests.helpers import assert_same_rows, run_sql
from tests.result_columns import assert_columns

JOBS = get_jobs()
EXPECTED_RESULTS_SQL = load_sql_statements()


@pytest.fixture(autouse=True)
def rough_tables_count_as_large(request):
    if request.node.callspec.params["data_dir"] == "rough":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in EXPECTED_RESULTS_SQL]
)
def test_job_matches_sql_reference(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(EXPECTED_RESULTS_SQL[name], data_dir)
    assert_columns(name, result_df)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(ReferenceImplementation, name)]
)
def test_job_matches_python_reference(spark, data_dir, by_hand, name):
    result_df = JOBS[name](spark, data_dir)
    assert_columns(name, result_df)
    assert_same_rows(result_df, getattr(by_hand, name)())


@pytest.mark.parametrize(
    "name",
    [
        n
        for n in JOBS
        if n not in EXPECTED_RESULTS_SQL and not hasattr(ReferenceImplementation, n)
    ],
)
def test_job_without_reference_has_expected_columns(spark, data_dir, small_dir, name):
    assert_columns(name, JOBS[name](spark, small_dir))


def test_graph_contraction_preserves_clusters(spark, data_dir, by_hand, monkeypatch):
    components_with_contraction = partial(components, max_remaining=20)
    monkeypatch.setattr(
        "mainstreet.operators.businesses.components", components_with_contraction
    )
    assert_same_rows(
        JOBS["business_clusters"](spark, data_dir), by_hand.business_clusters()
    )
