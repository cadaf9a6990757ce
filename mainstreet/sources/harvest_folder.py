"""Manage a harvest's output folder so that an interrupted harvest can resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, substring_index

from mainstreet import storage
from mainstreet.fields import CITY_KEY, PROFILE_KEY, VISIT_ORDER
from mainstreet.sources.city_files import write_city_files
from mainstreet.sources.commits import Commit, CommitLog, MergeTable
from mainstreet.sources.files import list_files, move_files

# City links such as ``nj/alpha`` and ``NJ/alpha`` may share a city file but are separate searches.
_SEARCHED_CITY_KEY = [*CITY_KEY, "searched_as"]


class HarvestFolder:
    """City CSV files in ``cities/``, and the tables that track harvest progress.

    New records are committed to ``records`` first. The city files and the ``visited`` set are
    derived from that commit, so ``recover`` can replay those writes after an interruption without
    losing or duplicating rows. Each batch appends files to a city without modifying existing ones.
    City links are added to ``finished_cities`` last.
    """

    def __init__(self, spark: SparkSession, folder: str):
        folder = storage.qualify_path(spark, folder)
        self.city_files = f"{folder}/cities"
        self.records = MergeTable(spark, f"{folder}/records")
        self.visited = MergeTable(spark, f"{folder}/visited")
        self.finished_cities = MergeTable(spark, f"{folder}/finished_cities")
        self._staged = CommitLog(spark, f"{folder}/staged_cities")

    def unfinished(self, searches: DataFrame) -> DataFrame:
        if not self.finished_cities.exists():
            return searches
        pending = _with_searched_as(searches).join(
            self.finished_cities.read(), _SEARCHED_CITY_KEY, "left_anti"
        )
        return pending.select(*searches.columns)

    def save(self, records: DataFrame, searches: DataFrame) -> None:
        """Commit the ``records`` found by ``searches`` and mark the searched cities as finished."""
        batch_id = f"harvest-{self.records.log.count() + 1}"
        self.records.add(records, batch_id)
        self.recover()
        self.finished_cities.add(
            _with_searched_as(searches).select(*_SEARCHED_CITY_KEY).distinct(), batch_id
        )

    def recover(self) -> None:
        """Sync the city files and the visited set with the last committed batch of records."""
        batch_number = self.records.log.count()
        batch_id = f"harvest-{batch_number}"
        if batch_number == 0 or self.visited.log.has(batch_id):
            return
        new_records = self.records.last_batch()
        if not self._staged.has(batch_id):
            version = self._staged.new_version()
            folder = f"{self._staged.folder}/{version}"
            write_city_files(new_records, folder, VISIT_ORDER, "profile_url", "extras")
            self._staged.commit(batch_id, Commit([version]))

        # A batch is staged only once, so the files left in staging are those not yet published.
        (version,) = self._staged.head().paths
        staging = f"{self._staged.folder}/{version}"
        prefix = f"/part-batch{batch_number:06d}-{version}-"
        target_path = regexp_replace("file_path", "/part-(?=[^/]*$)", prefix)
        storage.make_folder(self.city_files)
        moves = list_files(new_records.sparkSession, staging).select(
            "file_path", target_path.alias("named")
        )
        move_files(
            moves.filter(col("file_path").endswith(".csv")), staging, self.city_files
        )
        self.visited.add(new_records.select(*PROFILE_KEY), batch_id)


def _with_searched_as(searches: DataFrame) -> DataFrame:
    return searches.withColumn(
        "searched_as", substring_index("search_url", "&where=", -1)
    )
