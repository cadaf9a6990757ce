"""Market segmentation by clustering business categories."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lower,
    row_number,
    size,
    sort_array,
    split,
    struct,
)

from mainstreet.functions.text import categories
from mainstreet.operators.cleanup import usable
from mainstreet.runtime import (
    with_pushdown_barrier,
    materialize,
    repartition_small_input,
)

_WORD_BUCKETS = 1 << 13
_MAX_ITERATIONS = 10
_TOP_CATEGORIES = 5


def get_category_sets(listings: DataFrame) -> DataFrame:
    """Return the sorted ``categories`` of each usable listing that has at least one."""
    sorted_categories = sort_array(categories(col("additional_info")))
    category_sets = with_pushdown_barrier(
        repartition_small_input(usable(listings), "listing_id"),
        categories=sorted_categories,
    )
    return category_sets.filter(size("categories") > 0).select(
        "listing_id", "categories"
    )


def _with_words(category_sets: DataFrame) -> DataFrame:
    return category_sets.withColumn(
        "words", split(lower(array_join("categories", " ")), " ")
    )


def train(category_sets: DataFrame, max_segments: int) -> PipelineModel:
    """Cluster ``get_category_sets`` output using k-means with cosine distance on TF-IDF vectors.

    Rare words weigh most, so "Brake Supply" is close to "Brake Specialists" and far from "Soup
    Specialists". Each distinct category set is one point, weighted by its listing count.
    """
    training_df = materialize(
        _with_words(category_sets.groupBy("categories").count()).select(
            "words", "count"
        )
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="seen", numFeatures=_WORD_BUCKETS, binary=True
    )
    # Add an empty document to keep all IDF weights positive; cosine distance needs nonzero vectors.
    empty_document = category_sets.sparkSession.range(1, numPartitions=1).select(
        array()
    )
    idf_model = IDF(inputCol="seen", outputCol="features").fit(
        hashing_tf.transform(training_df.select("words").union(empty_document))
    )
    kmeans = KMeans(
        k=max_segments,
        distanceMeasure="cosine",
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        seed=1,
        predictionCol="segment",
    )
    return Pipeline(stages=[hashing_tf, idf_model, kmeans]).fit(training_df)


def assign_segments(model: PipelineModel, category_sets: DataFrame) -> DataFrame:
    return model.transform(_with_words(category_sets)).select(
        *category_sets.columns, "segment"
    )


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's listing count and top categories, in descending order of frequency."""
    frequency_window = Window.partitionBy("segment").orderBy(desc("count"), "category")
    top_categories = (
        assignments.select("segment", explode("categories").alias("category"))
        .groupBy("segment", "category")
        .count()
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= _TOP_CATEGORIES)
        .groupBy("segment")
        .agg(sort_array(collect_list(struct("place", "category"))).alias("top"))
        .select("segment", col("top.category").alias("top_categories"))
    )
    return (
        assignments.groupBy("segment")
        .agg(count("*").alias("listings"))
        .join(top_categories, "segment")
    )
