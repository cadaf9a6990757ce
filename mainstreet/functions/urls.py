"""Parse and build the directory's URLs, and derive file names from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from mainstreet.functions.text import null_if_empty, replace_literal, trimmed


def host(url: Column | str) -> Column:
    """Extract the lowercased host without a leading ``www.``; null if there is none."""
    authority = lower(regexp_extract(url, "://([^/?#]*)", 1))
    return null_if_empty(regexp_replace(authority, r"^www\.", ""))


def is_web_url(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://")


def encode_spaces(text: Column | str) -> Column:
    """Percent-encode spaces, the only character escaped in the directory's URLs."""
    return replace_literal(text, " ", "%20")


def extract_relative_path(url: Column, base_url: str) -> Column:
    """Return the part of a URL after ``base_url``; null if it does not have that prefix."""
    base_url = _ensure_trailing_slash(base_url)
    return when(url.startswith(base_url), substr(url, lit(len(base_url) + 1)))


def extract_path_after_domain(url: Column | str) -> Column:
    """Return the part of a URL after the first ``.com/``, regardless of host."""
    return regexp_extract(url, r"(?s)\.com/(.*)", 1)


def parse_state_and_city(path: Column) -> Column:
    """``ca/los%20angeles`` as a struct of ``state`` and ``city``; null for any other shape."""
    parts = split(path, "/")
    return when(
        size(parts) == 2, struct(parts[0].alias("state"), parts[1].alias("city"))
    )


def build_where_param(city: Column | str, state: Column | str) -> Column:
    """The place of a search, such as ``los%20angeles,%20ca``."""
    return concat(city, lit(",%20"), state)


def search_url(site_root: str, industry: Column | str, where: Column | str) -> Column:
    term = encode_spaces(trimmed(industry))
    return concat(
        lit(_ensure_trailing_slash(site_root) + "results?term="),
        term,
        lit("&where="),
        where,
    )


def build_zip_page_url(zip_root: str, state_name: Column | str) -> Column:
    return concat(
        lit(_ensure_trailing_slash(zip_root)), encode_spaces(state_name), lit("/")
    )


def city_slug(city: Column | str) -> Column:
    """Convert a city to its file name slug: ``los%20angeles`` becomes ``los_angeles``."""
    return replace_literal(city, "%20", "_")


def city_file_name(search_city: Column | str, state: Column | str) -> Column:
    return concat(search_city, lit("_"), state, lit(".csv"))


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def _ensure_trailing_slash(base_url: str) -> str:
    return base_url.removesuffix("/") + "/"
