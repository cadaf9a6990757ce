"""Tests for scratch directories, atomic file writes, session helpers and the CLI."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from mainstreet import arrow, storage
from mainstreet.cli import build_parser, get_jobs, main
from mainstreet.runtime import (
    Scratch,
    run_concurrently,
    is_small,
    scratch_folder,
    session_settings,
)
from tests.helpers import listing, collect_sorted_tuples, write_tables


def make_fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folder_uses_shared_checkpoint_dir(tmp_path):
    session = make_fake_cluster_session(tmp_path.as_uri())
    first = scratch_folder(session, "x")
    second = scratch_folder(session, "x")
    assert first.startswith(f"file:{tmp_path}/") and first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_cluster_session(None), "x")


def test_failed_write_leaves_no_partial_file(tmp_path):
    (tmp_path / "a").write_text("old")
    with pytest.raises(KeyError), storage.create(f"file:{tmp_path}/a") as stream:
        stream.write(b"new")
        raise KeyError
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("a", "old")
    ]


def test_staging_cleanup_keeps_only_moved_files(tmp_path):
    with storage.staging_folder(f"file:{tmp_path}") as staging_dir:
        abandoned_write = storage.create(f"{staging_dir}/a")
        abandoned_write.__enter__().write(b"half")
        with storage.create(f"{staging_dir}/a") as retry_stream:
            retry_stream.write(b"whole")
        storage.move(f"{staging_dir}/a", f"file:{tmp_path}/a")
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("a", "whole")
    ]


def test_is_small_requires_small_inputs_of_known_size(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9).filter("id < 10"))
    assert not is_small(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


def test_session_settings_are_restored_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "5",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, settings):
        assert spark.conf.getAll == original_conf | settings
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cli_options_are_derived_from_job_parameters():
    parse = build_parser().parse_args
    command = "state_cleanup_report in --states ca tx --rows-per-workbook 5 --output o"
    options = parse(command.split())
    assert (options.states, options.rows_per_workbook, options.output) == (
        ["ca", "tx"],
        5,
        "o",
    )
    options = parse(
        ["state_cleanup_keep_extras", "in", "--drop", '{"nj": []}', "--output", "o"]
    )
    assert options.drop == {"nj": []}
    assert all(name in build_parser().format_help() for name in get_jobs())


def test_cli_runs_job(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, listings=[listing(1), listing(2, address="CA 90001")]
    )
    main(
        ["zip_audit", input_dir, "--prefix", "0", "--result", f"{input_dir}/result"],
        spark,
    )
    result = spark.read.parquet(f"{input_dir}/result")
    assert collect_sorted_tuples(result, "listing_id", "reason") == [(2, "prefix")]


def test_cli_requires_output_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["state_workbook_export", "in"])
    assert "--output" in capsys.readouterr().err


def test_scratch_frees_only_directories_allocated_in_its_context(tmp_path):
    session = make_fake_cluster_session(tmp_path.as_uri())
    storage.make_folder(scratch_folder(session, "before"))
    with Scratch() as outer, Scratch():
        storage.make_folder(scratch_folder(session, "inside"))
    storage.make_folder(scratch_folder(session, "after"))
    outer.free()
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*")) == [
        "after",
        "before",
    ]


def test_arrow_batch_is_converted_to_rows_lazily():
    batch = pa.record_batch({"number": range(10_000), "line": [b"x" * 1_000] * 10_000})
    tracemalloc.start()
    try:
        rows = zip(
            arrow.to_rows([batch.slice(0, 0), batch]), range(10_000), strict=True
        )
        assert all(row == (number, b"x" * 1_000) for row, number in rows)
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 10
    finally:
        tracemalloc.stop()
