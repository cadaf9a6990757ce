"""Tests for distributed listing of directories that are too large to list directly."""

import pytest
from pyspark import SparkContext

from mainstreet.sources import files
from tests.helpers import collect_sorted_tuples


def test_distributed_listing_does_not_create_python_rdd(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "MAX_DIRECT_LISTING", 1)
    monkeypatch.setattr(
        SparkContext, "parallelize", lambda *_: pytest.fail("a Python RDD")
    )
    for name in ("a", "bb"):
        (tmp_path / name).write_text(name)
    assert collect_sorted_tuples(files.list_files(spark, str(tmp_path))) == [
        ("a", 1),
        ("bb", 2),
    ]
