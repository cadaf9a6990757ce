"""Flatten maps whose keys vary by row into top-level columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    map_filter,
    map_keys,
    size,
    to_json,
    when,
)

# Maximum number of columns in a spreadsheet.
MAX_SHEET_COLUMNS = 16_384
UNNAMED_COLUMN = "other fields"


def map_to_columns(
    rows: DataFrame, map_col: str, reserved_names: Sequence[str]
) -> list[Column]:
    """Return one column per key of ``map_col``, most frequent first, null where the key is absent.

    Keys that are empty, or that collide with another column name or the lowercase
    ``reserved_names``, are combined into a single JSON column. Raises ``ValueError`` if the keys
    would exceed the spreadsheet column limit.
    """
    max_keys = MAX_SHEET_COLUMNS - len(reserved_names)
    key_counts = (
        rows.select(explode(map_keys(map_col)).alias("key")).groupBy("key").count()
    )
    keys = [
        row.key for row in key_counts.orderBy(desc("count"), "key").take(max_keys + 1)
    ]
    if len(keys) > max_keys:
        raise ValueError(
            f"the records have more than {MAX_SHEET_COLUMNS} different fields"
        )
    column_keys = {}
    for key in keys:
        if key.lower() not in ("", UNNAMED_COLUMN, *reserved_names):
            column_keys.setdefault(key.lower(), key)
    columns = [col(map_col)[key].alias(key) for key in column_keys.values()]
    if remaining_keys := sorted(set(keys) - set(column_keys.values())):
        remaining_map = map_filter(map_col, lambda key, _: key.isin(remaining_keys))
        columns.append(
            when(size(remaining_map) > 0, to_json(remaining_map)).alias(UNNAMED_COLUMN)
        )
    return columns
