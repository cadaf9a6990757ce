"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py <data> <output>``.

Quality filtering runs first, so a low-quality document is never chosen to represent a duplicate
group. Near-duplicate removal runs before substring deduplication to reduce the text to match. PII
masking follows both, since placeholders would make distinct texts look alike. Packing runs last.

Every stage except the last preserves its input columns, regardless of their names, and recomputes
``n_chars`` if it modifies the text. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from mainstreet.llm.frames import stored
from mainstreet.llm.jobs import build_piece_report, read_documents
from mainstreet.llm.packing import pack, assemble_sequences
from mainstreet.llm.pii import mask_personal_data
from mainstreet.llm.quality import score_quality
from mainstreet.llm.simhash import drop_near_duplicates
from mainstreet.llm.suffix_dedup import remove_repeated_bytes
from mainstreet.runtime import Scratch, build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the documents and drop those it rejects, such as null texts."""
    return _apply_preserving_columns(docs, lambda df: score_quality(df).filter("keep"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return _apply_preserving_columns(
        docs, lambda df: drop_near_duplicates(df, shingle=3, max_distance=2)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte spans. Keeps all rows, even if emptied, and nulls."""

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped_text = when(col("text").isNotNull(), col("kept").cast("string"))
        annotated_df = remove_repeated_bytes(df, whole_characters=True)
        return _recompute_n_chars(annotated_df.withColumn("text", deduped_text))

    return _apply_preserving_columns(docs, deduplicate)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. Preserves all rows and null texts."""
    return _apply_preserving_columns(
        docs, lambda df: _recompute_n_chars(mask_personal_data(df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with IDs and positions. Null or empty text yields one end token."""
    return build_piece_report(pack(docs), "ids")


STAGES = [
    ("quality_filter", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_masking", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_scratch = Scratch()
    for _, stage in STAGES:
        with previous_scratch:
            result = stage(spark, docs, sf_dir)
        with Scratch() as current_scratch:
            docs = stored(result)
        previous_scratch.free()
        previous_scratch = current_scratch
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns aliased so it cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
