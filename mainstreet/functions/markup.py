"""Minimal HTML parser that extracts tags, nesting, text and links from a single page.

Unlike a browser, it does not run scripts or hide elements. ``mainstreet.functions.pages`` wraps
these helpers as Spark column expressions.
"""

import re
from collections import defaultdict
from collections.abc import Set
from functools import cached_property
from html import unescape
from html.entities import html5

from mainstreet.functions.text import WHITE_SPACE

# HTML void elements (no content) and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)

# In _IMPLIED_END_TAGS, a start tag closes an open element from the first set, unless an element
# from the second set (a scope boundary) lies between them.
_CELL_TAGS = frozenset({"td", "th"})
_TABLE_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_TAGS = frozenset({"table"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _BLOCK_TAGS - {"address", "div", "p"}),
    "tr": ({"tr"}, _TABLE_TAGS),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, _TABLE_TAGS)),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS, _TABLE_TAGS)),
}
# (open element, start tag) -> element implicitly inserted between them.
_IMPLIED_START_TAGS = {
    **{("table", tag): "tbody" for tag in _CELL_TAGS | {"tr"}},
    **{(section, cell): "tr" for section in _TABLE_SECTION_TAGS for cell in _CELL_TAGS},
}
# End tag -> scope boundaries it cannot cross. Inline end tags stop at any block element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_BLOCK_TAGS, _CELL_TAGS | _TABLE_TAGS),
    **dict.fromkeys(
        _CELL_TAGS | _TABLE_SECTION_TAGS | _TABLE_TAGS | {"tr"}, _TABLE_TAGS
    ),
    "li": _CELL_TAGS | _TABLE_TAGS | {"ul", "ol"},
    "a": _BLOCK_TAGS - {"p"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
# Matches a comment, a script or style with its content, a tag, a declaration, or a truncated tag.
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>"
    r"|[!?/][^>]*+>?"
    r"|[a-z].*)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_URL = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(.*)", re.DOTALL
)


class Element:
    """An HTML element spanning its page's tokens from ``start`` to ``end``."""

    __slots__ = ("tag", "attributes", "parent", "depth", "start", "end")

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", start: int, end: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.start = start
        self.end = end

    def get(self, name: str) -> str | None:
        return _get_attribute(self.attributes, name)

    def contains(self, other: "Element") -> bool:
        return self.start < other.start < self.end


class Page:
    """A tokenised HTML page, where ``texts[i]`` is the text that precedes ``tags[i]``."""

    def __init__(self, html: str, url: str = ""):
        parts = _TOKEN.split(html)
        self.url = url
        self.texts = parts[0::4]
        self.tags = [tag.lower() if tag else "" for tag in parts[2::4]]
        self.attributes = parts[3::4]

    def body_text(self) -> str | None:
        """Return the body's text nodes joined by a space, or None if there is no body tag."""
        if "body" not in self.tags:
            return None
        start = self.tags.index("body")
        end = [*self.tags, "/body"].index("/body", start)
        return _decode_entities(
            " ".join(filter(None, self.texts[start + 1 : end + 1]))
        ).strip(WHITE_SPACE)

    def hrefs(self) -> list[str]:
        """Return the trimmed href of every anchor that has one."""
        tokens = zip(self.tags, self.attributes, strict=True)
        raw_hrefs = (
            _get_attribute(attributes, "href")
            for tag, attributes in tokens
            if tag == "a"
        )
        return [href.strip(WHITE_SPACE) for href in raw_hrefs if href is not None]

    def select(self, selector: str) -> list[Element]:
        """Return the elements matching a CSS child selector, such as ``div.card > *``."""
        matches = None
        for step in selector.split(" > "):
            tag, _, class_name = step.partition(".")
            matches = [
                element
                for element in self.elements
                if (element.tag == tag or tag == "*")
                and (matches is None or element.parent in matches)
                and class_name in element.attributes
            ]
            matches = {
                e: None
                for e in matches
                if not class_name or class_name in (e.get("class") or "").split()
            }
        return list(matches)

    def links(self, selector: str) -> dict[Element, str]:
        """Map each selected element that has an href to its absolute URL, in document order."""
        hrefs = ((element, element.get("href")) for element in self.select(selector))
        return {
            element: resolve_url(self.url, href.strip(WHITE_SPACE))
            for element, href in hrefs
            if href is not None
        }

    def shown_text(self, element: Element) -> str | None:
        """Return an element's rendered text, with one line per block and whitespace collapsed."""
        lines = [[]]
        for token_index in range(element.start, element.end):
            tag = self.tags[token_index].lstrip("/")
            if tag == "br" or tag in _BLOCK_TAGS:
                lines.append([])
            lines[-1].append(_decode_entities(self.texts[token_index + 1]))
        cleaned_lines = (_SPACES.sub(" ", "".join(line)).strip(" ") for line in lines)
        return "\n".join(filter(None, cleaned_lines)) or None

    @cached_property
    def elements(self) -> list[Element]:
        """All elements in document order, with omitted end tags and table elements inferred."""
        num_tokens = len(self.tags)
        current = Element("", "", None, -1, num_tokens)
        elements, open_tags = [], defaultdict(list)
        for token_index, tag in enumerate(self.tags):
            if not tag:
                continue
            if tag[0] == "/":
                tag = tag[1:]
                if tag == current.tag:
                    open_tags[tag].pop()
                    current.end, current = token_index, current.parent
                elif open_tags[tag]:
                    scope_tags = _END_TAG_SCOPES.get(tag, _BLOCK_TAGS)
                    current = _close_element(
                        current, {tag}, scope_tags, token_index, open_tags
                    )
                continue
            if tag in _BLOCK_TAGS and open_tags["p"]:
                current = _close_element(
                    current, {"p"}, _BLOCK_TAGS, token_index, open_tags
                )
            if tag in _IMPLIED_END_TAGS:
                current = _close_element(
                    current, *_IMPLIED_END_TAGS[tag], token_index, open_tags
                )
                while implied := _IMPLIED_START_TAGS.get((current.tag, tag)):
                    elements.append(
                        current := Element(
                            implied, "", current, token_index, num_tokens
                        )
                    )
                    open_tags[implied].append(current.depth)
            if tag in _VOID_TAGS:
                elements.append(
                    Element(
                        tag,
                        self.attributes[token_index],
                        current,
                        token_index,
                        token_index,
                    )
                )
            else:
                elements.append(
                    current := Element(
                        tag,
                        self.attributes[token_index],
                        current,
                        token_index,
                        num_tokens,
                    )
                )
                open_tags[tag].append(current.depth)
        return elements


def _close_element(
    current: Element,
    tags: Set[str],
    scope_tags: Set[str],
    token_index: int,
    open_tags: dict[str, list[int]],
) -> Element:
    """Close the innermost open element in ``tags``, if in scope, and return the new current one.

    ``open_tags`` maps each tag to its open depths, which avoids traversing unclosed elements.
    """

    def max_open_depth(names: Set[str]) -> int:
        return max(
            (depths[-1] for name in names if (depths := open_tags.get(name))), default=0
        )

    depth = max_open_depth(tags)
    if depth == 0 or (depth < current.depth and depth < max_open_depth(scope_tags)):
        return current
    while current.depth >= depth:
        open_tags[current.tag].pop()
        current.end, current = token_index, current.parent
    return current


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _get_attribute(attributes: str, name: str) -> str | None:
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if key.lower() == name:
            return _ENTITY.sub(
                _decode_attribute_entity, double_quoted or single_quoted or unquoted
            )
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric references and exact entity names, so ``?a=1&copy=2`` is preserved."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )


def resolve_url(base_url: str, href: str) -> str:
    """Resolve an href per RFC 3986. Unlike ``urljoin``, this applies no other normalisation."""
    scheme, authority, path, query, fragment = _URL.match(href).groups("")
    if not scheme:
        scheme, base_authority, base_path, base_query, _ = _URL.match(base_url).groups(
            ""
        )
        if not authority:
            authority = base_authority
            if not path:
                path, query = base_path, query or base_query
            elif path[0] != "/":
                path = f"{base_path.rpartition('/')[0]}/{path}"
    if not (scheme and authority):
        return href
    return scheme + authority + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    segments = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    return "/" + "/".join(segments + [""] * path.endswith(("/.", "/..")))
