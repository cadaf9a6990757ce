"""Audit reports for the corpus operators. Each report is a function of ``(spark, data_dir)``.

A report runs one operator over a full table and replaces large outputs with hashes so that runs
can be compared. The constants hold equivalent DuckDB queries for reports expressible in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from mainstreet.llm import byte_bpe, frames, pii
from mainstreet.llm.licenses import scan_licenses
from mainstreet.llm.neighbours import BitCodeIndex
from mainstreet.llm.packing import pack
from mainstreet.llm.quality import score_quality
from mainstreet.llm.simhash import near_duplicate_groups
from mainstreet.llm.substring_dedup import remove_repeated_words
from mainstreet.llm.suffix_dedup import remove_repeated_bytes


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 2,048-token training sequences."""
    return build_piece_report(pack(_read_texts(spark, data_dir)))


def build_piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document for repeating an earlier 20-word sequence."""
    normalized_text = array_join(frames.words("kept_text"), " ")
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level token count and hashes of its ids and decoded bytes."""
    return byte_bpe.decode(byte_bpe.encode(_read_texts(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document for repeating an earlier 100-byte sequence."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the highest match confidence."""
    df = scan_licenses(_read_texts(spark, data_dir)).drop("text", "detections")
    return df.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: pattern match counts by kind, and all detected spans."""

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether it passes the quality filter."""
    return score_quality(_read_texts(spark, data_dir)).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 10 nearest neighbours, excluding self-matches, for ids divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return BitCodeIndex.build(vectors).search(vectors.filter(col("vec_id") % 100 == 0))
