"""Arrow UDFs for HTML extraction, which has no Spark built-in.

Each function extracts the fields a job needs from a page, in Arrow batches, and leaves filtering,
numbering and joining to Spark.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from mainstreet import arrow
from mainstreet.functions.markup import Page, resolve_url

_STRING_LIST_TYPE = pa.list_(pa.string())
_ANCHOR_TYPE = pa.struct({"href": pa.string(), "link": pa.string()})


@dataclass(frozen=True)
class Selectors:
    """CSS selectors for the directory's pages, as chains of direct ``tag.class`` children."""

    city_list: str = "div.cities-container"
    city_anchor: str = "li > a"
    state_heading_class: str = "state"
    category_anchor: str = "div.categories-wrapper > ul > li > a"
    card_anchor: str = "div.list-container > div.card > a"
    detail: str = "div.business-details > *"
    website_box: str = "div.external-links-container"
    about: str = "div.panel-container > div.panel-details"


def _apply_page_udf(
    extractor: Callable[[Page], Any],
    return_type: pa.DataType,
    html: Column | str,
    url: Column | None = None,
) -> Column:
    def read_slice(batch_slice: pa.RecordBatch) -> pa.Array:
        pages = zip(
            *(column.to_pylist() for column in batch_slice.columns), strict=True
        )
        return pa.array(
            [None if page[0] is None else extractor(Page(*page)) for page in pages],
            return_type,
        )

    def read_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), names=["html", "url"][: len(columns)])
        return pa.chunked_array(
            map(read_slice, arrow.iter_slices(batch)), return_type
        ).combine_chunks()

    read_batch.__name__ = extractor.__name__
    return arrow_udf(read_batch, from_arrow_type(return_type))(
        html, *([] if url is None else [url])
    )


def _pair_list_type(first_field: str, second_field: str) -> pa.DataType:
    return pa.list_(pa.struct({first_field: pa.string(), second_field: pa.string()}))


def city_urls(html: Column | str, url: Column, selectors: Selectors) -> Column:
    """Extract the URLs in a home page's first city list, excluding state headings."""

    def read_city_urls(page: Page) -> list[str]:
        return [
            link
            for city_list in page.select(selectors.city_list)[:1]
            for anchor, link in page.links(selectors.city_anchor).items()
            if city_list.contains(anchor)
            and selectors.state_heading_class not in (anchor.parent.get("class") or "")
        ]

    return _apply_page_udf(read_city_urls, _STRING_LIST_TYPE, html, url)


def category_anchors(html: Column | str, url: Column, selectors: Selectors) -> Column:
    """Extract the ``category_url`` and ``label`` of each popular category on a city page."""

    def read_categories(page: Page) -> list[tuple]:
        links = page.links(selectors.category_anchor)
        return [(link, page.shown_text(anchor)) for anchor, link in links.items()]

    return _apply_page_udf(
        read_categories, _pair_list_type("category_url", "label"), html, url
    )


def card_urls(html: Column | str, url: Column, selectors: Selectors) -> Column:
    """Extract the profile URL of each card on a results page."""

    def read_card_urls(page: Page) -> list[str]:
        return list(page.links(selectors.card_anchor).values())

    return _apply_page_udf(read_card_urls, _STRING_LIST_TYPE, html, url)


def profile_parts(html: Column | str, url: Column, selectors: Selectors) -> Column:
    """Extract a profile's detail ``classes`` and ``texts``, ``website`` URL and ``about`` text."""

    def read_profile(page: Page) -> tuple:
        details = page.select(selectors.detail)
        boxes = page.select(selectors.website_box)
        links = page.links("a").items()
        websites = (
            link for anchor, link in links if any(box.contains(anchor) for box in boxes)
        )
        return (
            [detail.get("class") or "" for detail in details],
            [page.shown_text(detail) for detail in details],
            next(websites, None),
            next(map(page.shown_text, page.select(selectors.about)), None),
        )

    fields = {
        "classes": _STRING_LIST_TYPE,
        "texts": _STRING_LIST_TYPE,
        "website": pa.string(),
        "about": pa.string(),
    }
    return _apply_page_udf(read_profile, pa.struct(fields), html, url)


def extract_table_rows(html: Column | str, row_selector: str) -> Column:
    """Extract the text of the ``td`` cells in each selected table row."""

    def read_table_rows(page: Page) -> list[list]:
        texts_by_row = defaultdict(list)
        for cell in page.select(f"{row_selector} > td"):
            texts_by_row[cell.parent].append(page.shown_text(cell))
        return [texts_by_row[row] for row in page.select(row_selector)]

    return _apply_page_udf(read_table_rows, pa.list_(_STRING_LIST_TYPE), html)


def body_text(html: Column | str) -> Column:
    """Extract the body text, excluding comments, scripts and styles; null if there is no body."""
    return _apply_page_udf(Page.body_text, pa.string(), html)


def links(html: Column | str, url: Column) -> Column:
    """Extract the absolute URL of every anchor."""
    return _apply_page_udf(_links, _STRING_LIST_TYPE, html, url)


def extract_first_anchor(
    html: Column | str, url: Column, keywords: Sequence[str]
) -> Column:
    """Extract the first ``href`` containing any of ``keywords``, and its absolute ``link``."""

    def read_first_anchor(page: Page) -> tuple | None:
        return _find_first_anchor(page, keywords)

    return _apply_page_udf(read_first_anchor, _ANCHOR_TYPE, html, url)


def extract_text_and_first_anchor(
    html: Column | str, url: Column, keywords: Sequence[str]
) -> Column:
    """Extract ``body_text`` and the first matching ``anchor``, parsing the page only once."""

    def read_text_and_anchor(page: Page) -> tuple:
        return page.body_text(), _find_first_anchor(page, keywords)

    return_type = pa.struct({"body_text": pa.string(), "anchor": _ANCHOR_TYPE})
    return _apply_page_udf(read_text_and_anchor, return_type, html, url)


def extract_text_and_links(html: Column | str, url: Column) -> Column:
    """Extract ``body_text`` and ``links``, parsing the page only once."""

    def read_text_and_links(page: Page) -> tuple:
        return page.body_text(), _links(page)

    return_type = pa.struct({"body_text": pa.string(), "links": _STRING_LIST_TYPE})
    return _apply_page_udf(read_text_and_links, return_type, html, url)


def _links(page: Page) -> list[str]:
    return [resolve_url(page.url, href) for href in page.hrefs()]


def _find_first_anchor(page: Page, keywords: Sequence[str]) -> tuple | None:
    matches = (
        href for href in page.hrefs() if any(keyword in href for keyword in keywords)
    )
    return next(((href, resolve_url(page.url, href)) for href in matches), None)
