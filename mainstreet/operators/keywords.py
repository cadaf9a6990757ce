"""Process keyword sheets, which list cities and industries under merged country and state cells.

Within a state, ``city`` and ``industry`` are two independent lists, not pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from mainstreet.functions import urls
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import materialize

_SHEET_STATE_KEY = ["source_file", "country", "state_name"]


def fill_merged_cells(df: DataFrame) -> DataFrame:
    """Forward-fill ``country`` and ``state_name`` independently within each sheet."""
    return order_within_groups(df, ["source_file"], ["row_pos"]).fill_down(
        "country", "state_name"
    )


def resolve_state_names(
    filled: DataFrame, state_codes: DataFrame, country: str
) -> DataFrame:
    """Map the distinct state names in ``country`` to codes; ``state`` is null for unknown names."""
    names = (
        filled.filter(col("country") == country)
        .select("state_name")
        .dropna()
        .distinct()
    )
    return names.join(state_codes, "state_name", "left")


def aggregate_state_lists(filled: DataFrame) -> DataFrame:
    """List cities and industries per sheet, country and state, pipe-delimited in sheet order."""

    def concat_in_sheet_order(name: str) -> Column:
        cells = collect_list(when(col(name).isNotNull(), struct("row_pos", name)))
        return array_join(sort_array(cells)[name], "|")

    state_window = Window.partitionBy("source_file", "country").orderBy("state_name")
    return (
        filled.dropna(subset=_SHEET_STATE_KEY)
        .groupBy(*_SHEET_STATE_KEY)
        .agg(
            (row_number().over(state_window) - 1).alias("state_pos"),
            concat_in_sheet_order("city").alias("cities"),
            concat_in_sheet_order("industry").alias("industries"),
            (count("city") * count("industry")).alias("searches"),
        )
    )


def build_sheet_searches(
    filled: DataFrame, state_codes: DataFrame, country: str, site_root: str
) -> DataFrame:
    """Build one search for each city and industry combination within a sheet and state."""
    with_state = materialize(
        filled.filter(col("country") == country).join(state_codes, "state_name")
    )
    join_keys = ["source_file", "state"]
    cities, industries = (
        with_state.dropna(subset=name).select(
            *join_keys, col("row_pos").alias(f"{name}_row"), name
        )
        for name in ("city", "industry")
    )
    where_param = urls.encode_spaces(urls.build_where_param("city", upper("state")))
    return salted_join(cities, industries, join_keys, salt_by=["city_row"]).select(
        "source_file",
        "city_row",
        "industry_row",
        "state",
        "city",
        "industry",
        urls.search_url(site_root, "industry", where_param).alias("search_url"),
    )


def audit_keyword_rows(
    df: DataFrame, state_codes: DataFrame, country: str
) -> DataFrame:
    """Return one row per sheet row and failed check, with the forward-filled country and state."""
    non_null_flags = {
        f"own_{name}": col(name).isNotNull() for name in ("country", "state_name")
    }
    filled = materialize(fill_merged_cells(df.withColumns(non_null_flags)))
    duplicate_cities = (
        filled.groupBy(*_SHEET_STATE_KEY, "city")
        .agg(F.min("row_pos").alias("first_row"), count("*").alias("times"))
        .filter(col("times") > 1)
    )
    has_state = col("state_name").isNotNull()
    checks = {
        "unplaced": coalesce("city", "industry").isNotNull()
        & (col("country").isNull() | ~has_state),
        "unknown_state": col("own_state_name")
        & col("state").isNull()
        & (col("country") == country),
        "carried_state": col("own_country") & ~col("own_state_name") & has_state,
        "repeated_city": col("row_pos") > col("first_row"),
    }
    problems = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return (
        salted_join(
            filled,
            duplicate_cities,
            [*_SHEET_STATE_KEY, "city"],
            "left",
            salt_by=["row_pos"],
        )
        .join(state_codes, "state_name", "left")
        .select(
            "source_file",
            "row_pos",
            explode(problems).alias("problem"),
            "country",
            "state_name",
        )
    )
