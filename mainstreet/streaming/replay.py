"""Replay a stored table through an incremental job in arrival order, for backfills or testing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal ranges of ``arrival_col``, an ID or a timestamp."""
    if num_batches < 1:
        raise ValueError("at least one batch is needed")
    position = col(arrival_col).cast("bigint")
    min_pos, max_pos = df.agg(F.min(position), F.max(position)).first()
    if min_pos is None:
        return [df] * num_batches
    bounds = (
        min_pos + (max_pos + 1 - min_pos) * i // num_batches
        for i in range(num_batches + 1)
    )
    return [
        df.filter(position.between(low, high - 1)) for low, high in pairwise(bounds)
    ]
