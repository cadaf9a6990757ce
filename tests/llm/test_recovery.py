"""Test that results are deterministic under task retries and repartitioning."""

import os
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from mainstreet.llm.substring_dedup import remove_repeated_words
from mainstreet.runtime import session_settings
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_repetitive_rows

STEPS = dict(corpus_pipeline.STAGES) | {
    "substring_dedup": lambda _, df, __: remove_repeated_words(df).drop("removed")
}


def inject_worker_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so each task reading partition 0 crashes mid-batch on its first attempt."""

    def crash_on_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for batch in batches:
            yield batch[: len(batch) // 2]
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                os._exit(1)
            yield batch[len(batch) // 2 :]

    return df.mapInArrow(crash_on_first_attempt, df.schema)


@pytest.mark.parametrize("name", STEPS)
def test_results_are_unchanged_by_task_retries_and_repartitioning(spark, name):
    rows = generate_repetitive_rows(seed=5, count=40)
    rows += rows[:7]
    expected = collect_sorted_tuples(
        STEPS[name](spark, make_documents(spark, rows), "")
    )
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        flaky_df = inject_worker_failure(make_documents(spark, rows[::-1]).coalesce(2))
        assert collect_sorted_tuples(STEPS[name](spark, flaky_df, "")) == expected
