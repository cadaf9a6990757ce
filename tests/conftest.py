import os
from pathlib import Path

import pytest

from mainstreet.runtime import build_session, session_settings
from mainstreet.sources.tables import SCHEMAS
from tests.by_hand import ReferenceImplementation
from tests.helpers import write_tables
from tests.rough_copy import write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="rough",
        help="Comma-separated folders under TEST_DATA_DIR on which to check whole jobs. "
        "'rough' is a copy of sf0.01 with hot keys, nulls, repeats and awkward text, "
        "and 'empty' has only the state codes and search terms.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Days, hours and weeks must be computed in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so small inputs exercise the large-input code paths."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "rough":
        return write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))
    if request.param == "empty":
        reference = ReferenceImplementation(data_root / "sf0.001")
        lookups = {
            name: reference.table(name) for name in ("state_codes", "industry_terms")
        }
        tables = dict.fromkeys(SCHEMAS, ()) | lookups
        return write_tables(tmp_path_factory.mktemp("empty"), **tables)
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def by_hand(data_dir) -> ReferenceImplementation:
    return ReferenceImplementation(data_dir)
