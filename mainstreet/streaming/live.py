"""Streaming table updates with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mainstreet import storage
from mainstreet.operators.skew import last_per_key
from mainstreet.runtime import run_for_effect
from mainstreet.sources.commits import VERSION_COLUMN, MergeTable
from mainstreet.sources.files import UNLIMITED_FILE_AGE
from mainstreet.sources.tables import SCHEMAS


def read_parquet_stream(
    spark: SparkSession, input_path: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files under ``input_path`` using the schema of ``table_name``."""
    input_path = storage.qualify_path(spark, input_path)
    storage.make_folder(input_path)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(input_path, recursiveFileLookup=True)


def deduplicate_stream(
    df: DataFrame, key: str, event_time: str, max_delay: str | None
) -> DataFrame:
    """Deduplicate a stream on ``key`` and ``event_time``.

    By default, state is kept indefinitely so that no late row is lost. A ``max_delay`` such as
    ``"10 days"`` sets a watermark that bounds the state and drops rows arriving later than that.
    """
    if max_delay:
        df = df.withWatermark(event_time, max_delay)
    return df.dropDuplicates([key, event_time])


def make_upsert_merge(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that upserts by ``key``, keeping the latest version of each row."""
    return lambda df: last_per_key(df, key, [VERSION_COLUMN])


@dataclass
class LiveTable:
    """Commits each micro-batch of ``stream`` to ``sink``, with its checkpoint under ``folder``.

    ``condense`` reduces a batch before it is written and must preserve its columns. ``derive``
    then receives the committed rows and the batch name, and updates downstream tables under that
    name; ``result`` is the table exposed to readers. Commits are idempotent: a batch replayed after
    a restart skips the tables that already have it and writes to the rest.
    """

    stream: DataFrame
    folder: str
    sink: MergeTable
    _: KW_ONLY
    condense: Callable[[DataFrame], DataFrame] | None = None
    derive: Callable[[DataFrame, str], None] | None = None
    result: MergeTable | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``."""
        self.sink.create(self.stream.schema)
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._commit)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        return (self.result or self.sink).read()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        with self.sink.log.listed_once():
            if self.sink.log.has(batch_name):
                # Even an already committed batch must be computed for Spark's state to advance.
                run_for_effect(batch_df)
            self.sink.add(
                self.condense(batch_df) if self.condense else batch_df, batch_name
            )
            if self.derive:
                self.derive(self.sink.last_batch(), batch_name)
