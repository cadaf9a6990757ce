"""Test building tables from fetched pages. All pages and email addresses are synthetic."""

import tracemalloc

import pyarrow as pa

from mainstreet.functions.pages import Selectors, body_text
from mainstreet.operators import directory, websites
from mainstreet.operators.directory import Directory
from tests.helpers import make_fetch, make_df, collect_rows, collect_sorted_tuples

BASE_URL = "https://shop.example/"


def test_current_page_is_latest_fetch_with_html(spark):
    fetches = [
        make_fetch(9, "late", "<body>old", 1),
        make_fetch(1, "late", "<body>new", 2, status=404),
        make_fetch(2, "late", None, 3),
        make_fetch(3, "tie", "<body>lower"),
        *[make_fetch(4, "tie", "<body>higher")] * 2,
        make_fetch(5, "failed", None),
    ]
    result_df = websites.extract_body_texts(make_df(spark, "website_pages", fetches))
    assert collect_sorted_tuples(result_df) == [("late", "new"), ("tie", "higher")]


def test_page_kind_comes_from_current_fetch(spark):
    cards_html = '<div class="list-container"><div class="card"><a href="/p">'
    fetches = [
        make_fetch(1, BASE_URL + "a", cards_html, 1, kind="results"),
        make_fetch(2, BASE_URL + "a", cards_html, 2, kind="city"),
        make_fetch(3, BASE_URL + "b", cards_html, 1, kind="results"),
        make_fetch(4, BASE_URL + "b", None, 2, kind="city"),
    ]
    site = Directory(make_df(spark, "directory_pages", fetches))
    assert collect_sorted_tuples(site.cards()) == [(BASE_URL + "b", 0, BASE_URL + "p")]


def test_selectors_are_configurable(spark):
    fetches = [
        make_fetch(1, BASE_URL, '<ol><li class="hit"><a href="p">', kind="results")
    ]
    site = Directory(
        make_df(spark, "directory_pages", fetches), Selectors(card_anchor="li.hit > a")
    )
    assert collect_sorted_tuples(site.cards(), "profile_url") == [(BASE_URL + "p",)]


def test_profile_records(spark):
    about_html = (
        '<div class="panel-container"><div class="panel-details">About</div></div>'
    )
    links_template = '<div class="external-links-container{}"><a>none</a><b><a href="/{}">Site</a></b></div>'
    pages = {
        "full": links_template.format(" ad", "first") + '<div class="business-details">'
        '<p class="address">old<p class="address">new<p class="address former">other'
        '<p class="teaser">old<p class="teaser"><p class="business-name">N/A</p>'
        + links_template.format("", "second"),
        "inexact": '<div class="business-details">'
        + links_template.format(" ad", "first"),
        "blank": about_html + links_template.format("", "first"),
    }
    fetches = [
        make_fetch(1, BASE_URL + name, html, kind="profile")
        for name, html in pages.items()
    ]
    profiles_df = Directory(make_df(spark, "directory_pages", fetches)).profiles()
    actual = {
        row.pop("profile_url"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in collect_rows(directory.profile_records(profiles_df))
    }
    assert actual == {
        BASE_URL
        + "full": {
            "has_details": True,
            "business_name": "N/A",
            "address": "new",
            "external_link": BASE_URL + "first",
        },
        BASE_URL + "inexact": {"has_details": True},
        BASE_URL + "blank": {"has_details": False, "additional_info": "About"},
    }


def test_follows_only_first_contact_link(spark, at_both_sizes):
    links_html = (
        '<a href="/cOnTaCt">Contact</a><a href="Contact-Us"><a href="/contact">'
    )
    fetches = [
        make_fetch(
            1,
            "http://old.example",
            "<body>a@x.example" + links_html,
            final_url=BASE_URL + "home/",
        ),
        make_fetch(2, BASE_URL + "home/Contact-Us", "<body>a@x.example b@x.example"),
        make_fetch(3, BASE_URL + "contact", "<body>c@x.example"),
        make_fetch(
            4,
            "http://mail.example",
            '<body><a href="mailto:contact@x.example">' + links_html,
        ),
    ]
    site_urls_df = make_df(
        spark, "link string", [("http://old.example",), ("http://mail.example",)]
    )
    emails_df = websites.site_emails(
        make_df(spark, "website_pages", fetches), site_urls_df
    )
    actual = collect_sorted_tuples(
        emails_df.filter("contact_url is not null"), "contact_url", "site_emails"
    )
    assert actual == [
        (BASE_URL + "home/Contact-Us", ["a@x.example", "b@x.example"]),
        ("mailto:contact@x.example", []),
    ]


def test_crawl_stays_on_final_host_of_seed_url(spark):
    fetches = [
        make_fetch(
            1, "http://track.example/1", '<body><a href="a">', final_url=BASE_URL
        ),
        make_fetch(
            2,
            BASE_URL + "a",
            f'<body><a href="{BASE_URL}b"><a href="c">',
            final_url="http://o.example",
        ),
        make_fetch(
            3, BASE_URL + "b", '<body>deep@x.example<a href="a"><a href="missing">'
        ),
        make_fetch(4, "http://o.example/c", "<body>elsewhere@x.example"),
        make_fetch(5, "no host", '<body>start@x.example<a href="other">'),
        make_fetch(6, "other", "<body>unreached@x.example"),
    ]
    seed_urls_df = make_df(
        spark, "link string", [("http://track.example/1",), ("no host",), (None,)] * 2
    )
    assert collect_sorted_tuples(
        websites.crawl_emails(seed_urls_df, make_df(spark, "website_pages", fetches))
    ) == [
        ("http://track.example/1", "deep@x.example", 2, BASE_URL + "b"),
        ("no host", "start@x.example", 0, "no host"),
    ]


def test_body_text_limits_peak_python_memory_per_batch(monkeypatch):
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda func, _: func)
    texts = [f"{n} {'x' * 5_000}" for n in range(2_000)]
    batch = pa.array([*(f"<body>{text}" for text in texts), None])
    tracemalloc.start()
    try:
        actual = body_text(batch)
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 5
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == [*texts, None]
    assert body_text(batch[:0]).to_pylist() == []
