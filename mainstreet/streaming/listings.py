"""Live tables built from the streams of listings and city files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mainstreet.operators.cleanup import located, usable
from mainstreet.sources.city_files import (
    get_malformed_records,
    split_records,
    to_listings,
    to_records,
)
from mainstreet.sources.commits import MergeTable
from mainstreet.streaming.live import LiveTable, make_upsert_merge

_ADDRESS_KEY = ["state", "address"]


def clean_records(
    files: DataFrame, city_folder: str, places: DataFrame, folder: str
) -> LiveTable:
    """Clean the records from ``watch_city_files`` and resolve their locations by ZIP code.

    The output is partitioned by state. Raw files are archived in ``<folder>/files``, and malformed
    records are written to ``<folder>/quarantine``.
    """
    spark = files.sparkSession
    cleaned = MergeTable(spark, f"{folder}/cleaned", partition_by=["state"])
    quarantine = MergeTable(spark, f"{folder}/quarantine")
    cleaned.create(located(to_listings(split_records(files)), places).schema)

    def clean_batch(batch_df: DataFrame, batch_name: str) -> None:
        records = to_records(batch_df, city_folder).persist()
        try:
            quarantine.add(get_malformed_records(records), batch_name)
            cleaned.add(located(to_listings(records), places), batch_name)
        finally:
            records.unpersist()

    archive = MergeTable(spark, f"{folder}/files")
    return LiveTable(files, folder, archive, derive=clean_batch, result=cleaned)


def shared_addresses(listings: DataFrame, folder: str) -> LiveTable:
    """Maintain an alert for each address with multiple businesses, noting when it became shared."""
    spark = listings.sparkSession
    arrivals = usable(listings).select(*_ADDRESS_KEY, "profile_url", "harvested_at")
    occupants = MergeTable(
        spark, f"{folder}/occupants", _get_first_arrivals, key=_ADDRESS_KEY
    )
    alerts = MergeTable(spark, f"{folder}/alerts", make_upsert_merge(_ADDRESS_KEY))
    alerts.create(_build_shared_address_alerts(arrivals).schema)

    def update_alerts(batch_df: DataFrame, batch_name: str) -> None:
        alerts.add(
            _build_shared_address_alerts(
                occupants.read(among=batch_df.select(*_ADDRESS_KEY))
            ),
            batch_name,
        )

    return LiveTable(
        arrivals,
        folder,
        occupants,
        condense=_get_first_arrivals,
        derive=update_alerts,
        result=alerts,
    )


def _get_first_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_ADDRESS_KEY, "profile_url").agg(
        F.min("harvested_at").alias("harvested_at")
    )


def _build_shared_address_alerts(occupants: DataFrame) -> DataFrame:
    # Spark's window group limit keeps only two rows per address in each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*_ADDRESS_KEY).orderBy("harvested_at")
    )
    second_occupants = occupants.withColumn("nth", row_number).filter(col("nth") == 2)
    return (
        occupants.groupBy(*_ADDRESS_KEY)
        .agg(count("harvested_at").alias("businesses"))
        .join(
            second_occupants.select(
                *_ADDRESS_KEY, col("harvested_at").alias("shared_since")
            ),
            _ADDRESS_KEY,
        )
    )
