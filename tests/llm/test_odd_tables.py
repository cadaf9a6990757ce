"""Test operators and stages on nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from mainstreet.llm import byte_bpe, licenses, packing, pii, quality, simhash, syncmers
from mainstreet.llm.substring_dedup import remove_repeated_words
from mainstreet.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

ROW_WISE_OPERATORS = {
    "words": remove_repeated_words,
    "bytes": remove_repeated_bytes,
    "tokens": lambda df: byte_bpe.decode(byte_bpe.encode(df)),
    "syncmers": syncmers.with_fingerprints,
    "simhash": simhash.with_fingerprints,
    "licenses": licenses.scan_licenses,
    "pii": pii.find_personal_data,
    "quality": quality.score_quality,
}
OVERWRITTEN_COLUMNS = (
    "ids n_tokens fingerprint removed KEPT spans keep score labels n_words".split()
)
PASSTHROUGH_COLUMNS = (
    "block tie row key count identity column_0 other_3 start a.b".split()
)


@pytest.fixture(scope="module")
def odd_table(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, None),
        (None, "no id"),
    ]
    extra_columns = {
        name: when(col("doc_id") > 3, name)
        for name in OVERWRITTEN_COLUMNS + PASSTHROUGH_COLUMNS
    }
    return make_documents(spark, rows).withColumns(extra_columns)


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_preserves_rows_and_passthrough_columns(odd_table, name):
    result_df = ROW_WISE_OPERATORS[name](odd_table)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    preserved_columns = [
        "doc_id",
        "text",
        *(f"`{column}`" for column in PASSTHROUGH_COLUMNS),
    ]
    assert collect_sorted_tuples(
        result_df, *preserved_columns
    ) == collect_sorted_tuples(odd_table, *preserved_columns)
    assert len(result_df.collect()) == odd_table.count()


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_preserves_row_count_for_empty_and_all_null_input(spark, name):
    for rows in ([], [(None, None)]):
        assert len(
            ROW_WISE_OPERATORS[name](make_documents(spark, rows)).collect()
        ) == len(rows)


@pytest.mark.parametrize("operator", [packing.pack, simhash.near_duplicate_groups])
def test_fixed_schema_operators_ignore_extra_columns(odd_table, operator):
    assert collect_sorted_tuples(
        operator(odd_table), "doc_id"
    ) == collect_sorted_tuples(odd_table, "doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, odd_table, name, stage):
    assert not stage(spark, odd_table.limit(0), "").collect()
    result_df = stage(spark, odd_table, "")
    assert result_df.collect()
    if name != "packing":
        assert result_df.dtypes == odd_table.dtypes
        assert set(collect_sorted_tuples(result_df)) <= set(
            collect_sorted_tuples(odd_table)
        )


@pytest.mark.parametrize("name", ["syncmers", "licenses"])
def test_plan_has_no_python_udfs_or_shuffles(odd_table, name):
    plan = get_executed_plan(ROW_WISE_OPERATORS[name](odd_table))
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "Exchange")
    )
