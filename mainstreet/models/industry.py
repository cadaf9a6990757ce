"""Industry classification based on the words in a business's name and description."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
)

from mainstreet.runtime import repartition_small_input

_WORD_BUCKETS = 1 << 15


def _with_words(listings: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "business_name", "additional_info"))
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    return repartition_small_input(listings, "listing_id").withColumn("words", words)


def train(listings: DataFrame) -> PipelineModel:
    """Train a naive Bayes classifier on listings labelled by ``industry``.

    Naive Bayes trains in a single pass and tolerates label noise. The labels are just the search
    terms, so some are wrong.
    """
    stages = [
        StringIndexer(
            inputCol="industry", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.3),
    ]
    return Pipeline(stages=stages).fit(_with_words(listings))


def score(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Predict each listing's industry and flag predictions that differ from its label."""
    label_indexer, *prediction_stages = model.stages
    predicted_industry = lit(list(label_indexer.labels))[col("prediction").cast("int")]
    return (
        PipelineModel(prediction_stages)
        .transform(_with_words(listings))
        .select(
            "listing_id",
            "industry",
            predicted_industry.alias("predicted_industry"),
            array_max(vector_to_array("probability")).alias("confidence"),
            (predicted_industry != col("industry")).alias("is_suspect"),
        )
    )


def compute_agreement_rates(scored: DataFrame) -> DataFrame:
    """Compute the fraction of listings whose prediction matches their label, per industry."""
    agreement_count = count_if(~col("is_suspect"))
    return scored.groupBy("industry").agg(
        count("*").alias("listings"),
        agreement_count.alias("agreeing"),
        (agreement_count / count("*")).alias("agreement"),
    )
