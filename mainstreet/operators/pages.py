"""Deduplicate the fetch log to one current page per URL.

HTML is by far the widest column. It is parsed in the scan stage, and only the extracted values are
shuffled to select each URL's latest fetch. The exception is filtering to more URLs than can be
broadcast, since shuffling a page costs far less than parsing it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from mainstreet.functions.urls import is_web_url
from mainstreet.operators.skew import last_per_key
from mainstreet.runtime import is_small, materialize, repartition_small_input

FETCH_ORDER = ["fetched_at", "fetch_id"]

# Broadcast up to this many requested URLs, as 8-byte hashes, to avoid parsing the other pages.
MAX_BROADCAST_URLS = 2_000_000


def landing_url() -> Column:
    """Return the final URL of a fetch after redirects."""
    return coalesce("final_url", "url")


def filter_with_html(fetches: DataFrame) -> DataFrame:
    return fetches.filter(col("html").isNotNull())


def should_prefilter(wanted: DataFrame | None, fetches: DataFrame) -> bool:
    """Return whether specific URLs are requested from a log too large to process in full."""
    return wanted is not None and not is_small(fetches)


def prefilter_by_url_hash(fetches: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep fetches whose URL hash matches a URL in the single-column DataFrame ``wanted``."""
    hashes = wanted.dropna().select(xxhash64(*wanted.columns).alias("_wanted"))
    hashes = (
        broadcast(hashes) if hashes.count() <= MAX_BROADCAST_URLS else hashes.distinct()
    )
    return fetches.join(hashes, xxhash64("url") == col("_wanted"), "left_semi")


def current_pages(
    fetches: DataFrame, wanted: DataFrame | None = None, **projections: Column
) -> DataFrame:
    """Select ``url`` and ``projections`` from each URL's latest fetch that returned HTML.

    ``wanted`` is a single-column DataFrame of the URLs the caller will look up. It is only a hint:
    other pages may be returned too. Prefiltering counts it, so it should be cheap to compute.
    """
    html_fetches = repartition_small_input(filter_with_html(fetches), "url")
    if should_prefilter(wanted, fetches):
        html_fetches = prefilter_by_url_hash(html_fetches, wanted)
    columns = (column.alias(name) for name, column in projections.items())
    pages = html_fetches.select("url", *FETCH_ORDER, *columns)
    return last_per_key(pages, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)


def filter_to_current_kind(
    fetches: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Drop fetches whose ``kind`` differs from that of their URL's current page.

    This lets a filter on ``kind`` run before deduplication and be pushed down to the scan.
    If no URL has multiple kinds, which is the usual case, the log is returned unchanged. When
    ``wanted`` is given, only those URLs are checked.
    """
    kind_hash = xxhash64("kind")
    mixed_kind_urls = (
        (fetches if wanted is None else prefilter_by_url_hash(fetches, wanted))
        .groupBy(xxhash64("url").alias("_url"))
        .agg((F.min(kind_hash) != F.max(kind_hash)).alias("is_mixed"))
        .filter("is_mixed")
    )
    if mixed_kind_urls.isEmpty():
        return fetches
    current_kinds = (
        filter_with_html(fetches)
        .join(mixed_kind_urls, xxhash64("url") == col("_url"), "left_semi")
        .groupBy("url")
        .agg(max_by("kind", struct(*FETCH_ORDER)).alias("_kind"))
    )
    return (
        fetches.join(materialize(current_kinds), "url", "left")
        .filter(col("kind") == coalesce("_kind", "kind"))
        .select(*fetches.columns)
    )


def find_missing_pages(fetches: DataFrame, **urls_by_stage: DataFrame) -> DataFrame:
    """Return each stage's distinct web URLs that have no page yet, with their attempt counts."""
    stage_urls = (urls.select(lit(stage), "*") for stage, urls in urls_by_stage.items())
    required_urls = (
        reduce(DataFrame.union, stage_urls)
        .toDF("stage", "url")
        .filter(is_web_url(col("url")))
    )
    history = fetches.groupBy("url").agg(
        bool_or(col("html").isNotNull()).alias("has_page"),
        count_distinct("fetch_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    return (
        required_urls.distinct()
        .join(history, "url", "left")
        .filter(~coalesce("has_page", lit(False)))
        .select("stage", "url", "attempts", "last_attempt_at")
        .fillna({"attempts": 0})
    )


def get_latest_statuses(fetches: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``last_status`` of its latest attempt, including failures."""
    latest_status = max_by("status", struct(*FETCH_ORDER))
    return fetches.groupBy("url").agg(latest_status.alias("last_status"))


def to_page_store_rows(fetches: DataFrame) -> DataFrame:
    """Convert fetches to page store rows. Failed fetches only populate ``url`` and ``last_*``."""
    page_exprs = {
        "fetch_id": col("fetch_id"),
        "fetched_at": col("fetched_at"),
        "landing_url": landing_url(),
        "html_length": length("html"),
    }
    return fetches.select(
        "url",
        *(
            when(col("html").isNotNull(), expr).alias(name)
            for name, expr in page_exprs.items()
        ),
        "html",
        col("status").alias("last_status"),
        struct(*FETCH_ORDER).alias("last_attempt"),
    )


def merge_store_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per URL, with its latest page and latest attempt, including failures.

    Each column is aggregated separately, so ``html`` is pruned from the scan when not selected.
    """
    page_order = when(col("fetch_id").isNotNull(), struct(*FETCH_ORDER))
    page_cols = ["fetch_id", "fetched_at", "landing_url", "html_length", "html"]
    return entries.groupBy("url").agg(
        *(max_by(name, page_order).alias(name) for name in page_cols),
        max_by("last_status", "last_attempt").alias("last_status"),
        F.max("last_attempt").alias("last_attempt"),
    )
