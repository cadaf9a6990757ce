"""Plan a harvest with one search per city and industry in the requested states."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, lower, struct

from mainstreet.functions import urls
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.skew import first_per_key
from mainstreet.sources.dimensions import Industry

_PAGE_ORDER = ["home_url", "link_pos"]


def get_listed_cities(city_links: DataFrame, site_root: str) -> DataFrame:
    """Keep each city link's first occurrence; ``place`` is only set for ``<root><state>/<city>``."""
    links = first_per_key(
        city_links.select("city_url", *_PAGE_ORDER), ["city_url"], _PAGE_ORDER
    )
    path = urls.extract_relative_path(col("city_url"), site_root)
    return links.withColumn("place", urls.parse_state_and_city(path))


def build_search_plan(
    cities: DataFrame, states: DataFrame, industries: Sequence[Industry], site_root: str
) -> DataFrame:
    """Build the searches and their order for the ``get_listed_cities`` rows in ``states``."""
    selected_cities = cities.withColumn("state", lower("place.state")).join(
        states, "state", "left_semi"
    )
    where_param = urls.build_where_param("place.city", "place.state")
    return (
        order_within_groups(selected_cities, ["state"], _PAGE_ORDER)
        .number("city_pos")
        .select("*", inline(_build_search_terms(industries)))
        .select(
            "state",
            col("city_pos").cast("int"),
            "industry_pos",
            urls.city_slug("place.city").alias("search_city"),
            "industry",
            urls.search_url(site_root, "industry", where_param).alias("search_url"),
        )
    )


def _build_search_terms(industries: Sequence[Industry]) -> Column:
    terms = array(
        *(struct(lit(industry.position), lit(industry.name)) for industry in industries)
    )
    return terms.cast("array<struct<industry_pos: int, industry: string>>")


def select_industries(
    industries: Sequence[Industry], names: Sequence[str]
) -> list[Industry]:
    """Return the named industries in search order. Raises ``ValueError`` for unknown names."""
    if unknown := sorted(set(names) - {industry.name for industry in industries}):
        raise ValueError(f"unknown industries: {', '.join(unknown)}")
    return [industry for industry in industries if industry.name in names]


def find_planning_problems(
    unreadable_workbooks: DataFrame, states: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the files, state names and links skipped during planning, each with its ``problem``."""
    subjects_by_problem = {
        "unreadable_workbook": unreadable_workbooks.select("file_name"),
        "unknown_state": states.filter(col("state").isNull()).select("state_name"),
        "malformed_city_link": cities.filter(col("place").isNull()).select("city_url"),
    }
    labelled = (
        subjects.select(lit(problem), "*")
        for problem, subjects in subjects_by_problem.items()
    )
    return reduce(DataFrame.union, labelled).toDF("problem", "subject")


def split_into_waves(searches: DataFrame, num_waves: int) -> list[DataFrame]:
    """Split a plan into at most ``num_waves`` similarly sized batches, preserving per-state order."""
    if num_waves < 1:
        raise ValueError("a harvest needs at least one wave")
    probabilities = [wave / num_waves for wave in range(1, num_waves)]
    quantiles = (
        sorted(set(searches.approxQuantile("city_pos", probabilities, 0.01)))
        if probabilities
        else []
    )
    bounds = pairwise([-math.inf, *quantiles, math.inf])
    position = col("city_pos")
    return [
        searches.filter((position > low) & (position <= high)) for low, high in bounds
    ]
