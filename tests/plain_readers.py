"""Standard-library reference readers for HTML, XLSX and CSV that share no code with the package."""

import csv
import io
import re
import zipfile
from html.parser import HTMLParser
from pathlib import Path
from xml.dom import minidom
from xml.etree.ElementTree import Element, SubElement

_VOID_TAGS = {"br", "hr", "img", "meta", "link", "input", "frame"}
_BLOCK_TAG_PATTERN = re.compile(
    "div|p|ul|ol|li|h[1-6r]|table|tbody|t[rdh]|header|footer|main|nav|aside|pre"
)


class Document(HTMLParser):
    """Parse HTML into an element tree with ``#text`` nodes and collect the body's text runs."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("#document")
        self.open = [self.root]
        self.runs = None
        self.in_body = False
        self.feed(html)
        # Browsers discard markup truncated at the end of the input; close() would keep it.
        if not re.match("<[a-zA-Z/!]", self.rawdata):
            self.close()

    def handle_starttag(self, tag, attrs):
        self._end_run()
        if tag == "body" and self.runs is None:
            self.runs, self.in_body = [""], True
        if _BLOCK_TAG_PATTERN.fullmatch(tag):
            self._end({"p"}, {"table"})
        if tag == "li":
            self._end({"li"}, {"ul", "ol"})
        if tag in ("td", "th", "tr"):
            self._end({"tr"} if tag == "tr" else {"td", "th"}, {"table"})
        if tag == "tr" and self.open[-1].tag == "table":
            self.open.append(SubElement(self.open[-1], "tbody"))
        element = SubElement(
            self.open[-1], tag, {key: value or "" for key, value in attrs[::-1]}
        )
        if tag not in _VOID_TAGS:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self._end_run()
        self.in_body &= tag != "body"
        self._end({tag}, {"table"})

    def handle_comment(self, data):
        self._end_run()

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data
            if self.in_body:
                self.runs[-1] += data

    def _end_run(self):
        if self.in_body:
            self.runs.append("")

    def _end(self, tags, boundary_tags):
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return

    def body_text(self):
        return None if self.runs is None else " ".join(filter(None, self.runs)).strip()


def filter_elements(elements, tag, css_class=None):
    return [
        element
        for element in elements
        if element.tag == tag and css_class in [None, *element.get("class", "").split()]
    ]


def find_children(parents, tag, css_class=None):
    return filter_elements(
        [child for parent in parents for child in parent], tag, css_class
    )


def shown_text(element):
    def extract_text(node):
        inner_text = (node.text or "") + "".join(map(extract_text, node))
        return (
            f"\0{inner_text}\0"
            if node.tag == "br" or _BLOCK_TAG_PATTERN.fullmatch(node.tag)
            else inner_text
        )

    lines = (" ".join(line.split()) for line in extract_text(element).split("\0"))
    return "\n".join(filter(None, lines)) or None


def read_workbook_cells(content: bytes) -> dict[int, dict[str, str | None]]:
    """Return the first sheet's cell text, keyed by row number and column letter."""
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part_name, tag):
        return minidom.parseString(workbook.read(part_name)).getElementsByTagName(tag)

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        r.getAttribute("Target")
        for r in relationships
        if r.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = (
        find_elements("xl/sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in workbook.namelist()
        else []
    )
    rows = {}
    for cell in find_elements(
        sheet_path[1:] if sheet_path[0] == "/" else f"xl/{sheet_path}", "c"
    ):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = extract_text(cell, "t") or extract_text(cell, "v")
        if cell.getAttribute("t") == "s":
            value = extract_text(shared_strings[int(value)], "t")
        rows.setdefault(int(row_number), {})[column] = value or None
    return rows


def parse_csv_records(content: str) -> list[list[str] | None]:
    """Parse non-empty CSV records, using None for a record with an unterminated quoted field."""
    buffer = io.StringIO(content.removeprefix("\ufeff") + "\nEND", newline="")
    *records, last_record = filter(None, csv.reader(buffer))
    return records if last_record == ["END"] else [*records, None]


def read_csv_rows(output_dir: Path) -> list[dict]:
    """Read rows from all Spark CSV part files under ``output_dir``, in file path order."""
    rows = []
    for path in sorted(output_dir.rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
