"""Test the HTML parser on synthetic pages, including deliberately malformed ones."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstreet.functions.markup import Page, resolve_url
from tests.plain_readers import Document, find_children, filter_elements


def texts(html: str, selector: str) -> list:
    page = Page(html)
    return [page.shown_text(element) for element in page.select(selector)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<BODY><td>a@x.example</td><td>Call</td></BODY>after", "a@x.example Call"),
        ("<body>a<!-- b -->c<script>'</p>d'</script><style>e</style> <i>f", "a c   f"),
        ("<body> a&nbsp;&#64;  1 < 2 &amp </body>", "a\xa0@  1 < 2 &"),
        ("<body title='a > b'>c<img alt=\"<d>\">", "c"),
        ("<body>a<!-- never closed <p>b", "a"),
        ("<body>a<a href='cut off", "a"),
        ("<body></body>", ""),
        ("<!-- <body> --><p>no body", None),
    ],
)
def test_body_text(html, expected):
    assert Page(html).body_text() == expected


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "<body>",
                "</body>",
                "<p class='>'>",
                "</P>",
                "<br/>",
                "<!--<b>-->",
                "x",
                " ",
                "\n",
            ]
            + [
                "<script>a<b</script>",
                "&amp;",
                "&lt;",
                "&copy",
                "< ",
                ">",
                "<!DOCTYPE html>",
            ]
        )
    )
)
def test_body_text_matches_standard_parser(fragments):
    html = "".join(fragments)
    assert Page(html).body_text() == Document(html).body_text()


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from("< > / a td tr li p table href = ' \" &# 9 !-- script".split())
    )
)
def test_parses_arbitrary_input_without_error(fragments):
    page = Page(" ".join(fragments).replace("< ", "<"), "http://a.example/")
    page.hrefs(), page.links("*"), page.body_text()
    for element in page.elements:
        page.shown_text(element)


@pytest.mark.parametrize(
    "unit", ["<b>", "<b></i>", "<div><li>", "<a '", "<!--", "<script ", "&#9"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    page = Page("<body>" + unit * 100_000 + "9" * 5_000)
    page.select("div > a"), page.body_text()
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("html", "path", "expected"),
    [
        (
            "<div class='a b'><i>1</i></div><div class='a-b'><i>2</i></div>",
            "div.a > i",
            ["1"],
        ),
        (
            "<DIV CLASS=a><I>1</I><b><i>2</i></b></DIV><div class=A><i>3",
            "div.a > i",
            ["1"],
        ),
        ("<div><img><p>1<p>2<div>3</div>4</div>", "div > *", [None, "1", "2", "3"]),
        ("<ul><li>1<li>2<ul><li>3</ul><li>4</ul>5", "ul > li", ["1", "2\n3", "3", "4"]),
        (
            "<table><tr><td>1<td>2<tr><th>3</table>4",
            "table > tbody > tr",
            ["1\n2", "3"],
        ),
        (
            "<table><thead><tr><td>1</thead><tr><td>2</table>",
            "table > tbody > tr",
            ["2"],
        ),
        ("<table><td>1<td>2</table>", "table > tbody > tr > td", ["1", "2"]),
        (
            "<table class=a><tr><td><table><tr><td>1</table>2",
            "table.a > * > tr",
            ["1\n2"],
        ),
        ("<div><table><tr><td>1</div>2</td></table></div>3", "div", ["1\n2"]),
        ("<div> a<b>b</b>\n c&nbsp; <br> <p></p>d</span></div>", "div", ["ab c\nd"]),
        ("<!-- <div>1</div> --><script><div>2</div></script>", "div", []),
    ],
)
def test_selection_and_visible_text(html, path, expected):
    assert texts(html, path) == expected


def test_hrefs_are_decoded_as_attributes():
    html = (
        '<a name=x><a data-href="no" HREF=" /a?b=1&amp;c=2&copy=3 " href="second">'
        "<a href><a title='href=no' href=/bare&#64;><link href='/style'><a href='/cut>"
    )
    assert Page(html).hrefs() == ["/a?b=1&c=2&copy=3", "", "/bare@"]


# Examples from RFC 3986, section 5.4, followed by cases that urljoin would over-normalize.
@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("./g", "http://a/b/c/g"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("HTTP://G/x/../%7e?#", "HTTP://G/%7e?#"),
        ("g//h", "http://a/b/c/g//h"),
        ("mailto:a/../b", "mailto:a/../b"),
        ("http://[broken", "http://[broken"),
    ],
)
def test_resolve_url(href, expected):
    assert resolve_url("http://a/b/c/d;p?q", href) == expected


def test_resolve_url_with_pathless_or_invalid_base():
    assert resolve_url("http://a", "g") == "http://a/g"
    assert resolve_url("not a url", "../g") == "../g"


@pytest.mark.parametrize(
    "parent, child", [("div", "div"), ("ul", "li"), ("tr", "td"), ("div", "p")]
)
def test_end_tags_close_elements_after_many_unclosed_tags(parent, child):
    def build_html(num_unclosed: int) -> str:
        items = "".join(
            f"<{child} class=b>{'<span>' * num_unclosed}{n}</{child}>" for n in range(3)
        )
        return f"<table><{parent} class=a>{items}</{parent}></table>footer"

    parents = filter_elements(Document(build_html(5_000)).root.iter(), parent, "a")
    expected = [
        next(item.iter("#text")).text for item in find_children(parents, child, "b")
    ]
    assert (
        texts(build_html(5_000), f"{parent}.a > {child}.b")
        == expected
        == ["0", "1", "2"]
    )
