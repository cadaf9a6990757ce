"""Parse the directory site into tables of cities, categories, result cards and profiles."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from mainstreet.fields import DETAIL_CLASSES, HEADERS
from mainstreet.functions import pages, urls
from mainstreet.functions.delimited import get_value_by_header
from mainstreet.functions.pages import Selectors
from mainstreet.operators.pages import (
    current_pages,
    landing_url,
    filter_to_current_kind,
)
from mainstreet.runtime import is_small, materialize


class Directory:
    """Parsed views of the current pages in a directory fetch log.

    Methods that take ``url_filter``, a single-column DataFrame of URLs, use it to skip other
    pages when that is cheap; see ``current_pages``.
    """

    def __init__(self, fetches: DataFrame, selectors: Selectors | None = None):
        self._fetches = fetches
        self._selectors = selectors or Selectors()

    def city_links(self) -> DataFrame:
        """Return ``home_url``, ``link_pos``, ``city_url``, ``state`` and ``city`` for each link."""
        location = urls.parse_state_and_city(urls.extract_path_after_domain("city_url"))
        return (
            self._read("home", pages.city_urls)
            .select("url", posexplode("found"))
            .toDF("home_url", "link_pos", "city_url")
            .withColumns({"state": lower(location["state"]), "city": location["city"]})
        )

    def category_links(self, url_filter: DataFrame | None = None) -> DataFrame:
        """Return ``city_url``, ``category_pos``, ``category_url`` and ``label`` for each link."""
        return (
            self._read("city", pages.category_anchors, url_filter)
            .select("url", posexplode("found").alias("category_pos", "category"))
            .select(col("url").alias("city_url"), "category_pos", "category.*")
        )

    def cards(
        self, url_filter: DataFrame | None = None, limit: int | None = None
    ) -> DataFrame:
        """Return ``page_url``, ``card_pos`` and ``profile_url``, up to ``limit`` cards per page."""
        cards = col("found") if limit is None else F.slice("found", 1, limit)
        return self._read("results", pages.card_urls, url_filter).select(
            col("url").alias("page_url"),
            posexplode(cards).alias("card_pos", "profile_url"),
        )

    def profiles(self, url_filter: DataFrame | None = None) -> DataFrame:
        """Return ``profile_url`` and the raw profile fields used by the functions below."""
        parsed = self._read("profile", pages.profile_parts, url_filter)
        return parsed.select(col("url").alias("profile_url"), "found.*")

    @cached_property
    def _by_kind(self) -> DataFrame:
        return filter_to_current_kind(self._fetches)

    def _read(
        self,
        kind: str,
        parser: Callable[..., Column],
        url_filter: DataFrame | None = None,
    ) -> DataFrame:
        parsed = parser("html", landing_url(), self._selectors)
        is_kind = col("kind") == kind
        if is_small(self._fetches):
            fetches = self._by_kind
        else:
            candidate_urls = (
                self._fetches.filter(is_kind).select("url")
                if url_filter is None
                else url_filter
            )
            fetches = filter_to_current_kind(self._fetches, candidate_urls)
        return current_pages(fetches.filter(is_kind), url_filter, found=parsed)


def detail(css_class: Column | str) -> Column:
    """Return the text of a profile's last detail whose class attribute is exactly ``css_class``."""
    return get_value_by_header(reverse("classes"), reverse("texts"), css_class)


def record_columns() -> dict[str, Column]:
    """Return the expressions for a profile's fixed-schema business record, by column name."""
    has_website_detail = array_contains("classes", DETAIL_CLASSES["external_link"])
    return {
        "has_details": size("classes") > 0,
        **{name: detail(css_class) for name, css_class in DETAIL_CLASSES.items()},
        "external_link": when(has_website_detail, col("website")),
        "teaser": detail("teaser"),
        "bullets": detail("bullets-container"),
        "additional_info": col("about"),
    }


def other_details() -> Column:
    """Return a map from CSS class to text for the details that are not report fields."""
    classes = array_except("classes", lit(list(DETAIL_CLASSES.values())))
    return map_from_arrays(classes, transform(classes, detail))


def profile_records(profiles: DataFrame) -> DataFrame:
    columns = record_columns()
    return profiles.withColumns(columns).select("profile_url", *columns)


def profile_fields(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and CSS class, with its first position and last text value."""
    fields = transform(
        array_distinct("classes"),
        lambda field: struct(
            field.alias("field"),
            (array_position("classes", field) - 1).cast("int").alias("field_pos"),
            detail(field).alias("value"),
        ),
    )
    return profiles.select("profile_url", inline(fields))


def count_profiles_by_field(fields: DataFrame) -> DataFrame:
    """Count profiles per field in ``profile_fields`` and add each field's city file header."""
    counts = materialize(
        fields.groupBy("field").agg(
            count("*").alias("pages"),
            count("value").alias("filled_pages"),
            count_if(col("field_pos") == 0).alias("first_on"),
        )
    )
    # Every profile with any fields has exactly one at position 0, so this sum counts profiles.
    profile_count = counts.agg(F.sum("first_on")).scalar()
    headers = map_from_arrays(
        lit(list(DETAIL_CLASSES.values())),
        lit([HEADERS[name] for name in DETAIL_CLASSES]),
    )
    return counts.select(
        "field",
        coalesce(try_element_at(headers, "field"), "field").alias("header"),
        "pages",
        "filled_pages",
        (col("pages") / profile_count).alias("share"),
    )
