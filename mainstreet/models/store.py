"""Versioned model storage. Each run saves a new release; the latest committed one is loaded."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from mainstreet.sources.commits import Commit, CommitLog


class ModelStore:
    def __init__(self, spark: SparkSession, folder: str):
        self._log = CommitLog(spark, folder)

    def save(self, model: PipelineModel) -> None:
        release = f"release-{self._log.new_version()}"
        model.save(f"{self._log.folder}/{release}")
        self._log.commit("release", Commit([release]))

    def load(self) -> PipelineModel:
        (release,) = self._log.head().paths
        return PipelineModel.load(f"{self._log.folder}/{release}")
