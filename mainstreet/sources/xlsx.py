"""Single-file XLSX reader and writer, limited to first-sheet text and a yellow cell fill."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from string import digits
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat

YELLOW = "FFFF00"
YELLOW_STYLE = 1

_CHUNK_BYTES = 1 << 16

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_ESCAPE = re.compile("_x([0-9A-Ca-cEeFf][0-9A-Fa-f]{3}|[Dd][0-7][0-9A-Fa-f]{2})_")


def _render_relationships(**targets: str) -> str:
    items = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{items}</Relationships>'


# Static workbook parts: everything except the worksheet data.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": _render_relationships(officeDocument="xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _render_relationships(
        worksheet="worksheets/sheet1.xml", styles="styles.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="3"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill>'
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{YELLOW}"/></patternFill></fill>'
        '</fills><borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>'
        '</cellStyleXfs><cellXfs count="2">'
        '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
        '<xf numFmtId="0" fontId="0" fillId="2" borderId="0" xfId="0" applyFill="1"/></cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
        "</styleSheet>"
    ),
}


def pack_sheet(stream: BinaryIO, rows: Iterable[bytes], zip64: bool) -> None:
    """Stream serialized ``<row>`` elements into a workbook.

    Raises ``LargeZipFile`` if the sheet is too large and ``zip64`` is disabled. Not every
    spreadsheet application supports ZIP64.
    """
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + xml)
        part = archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=zip64)
        with io.BufferedWriter(part, 1 << 20) as writer:
            size = writer.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'.encode()
            )
            for row in rows:
                size += len(row)
                if not zip64 and 1.05 * size > zipfile.ZIP64_LIMIT:
                    raise zipfile.LargeZipFile
                writer.write(row)
            writer.write(b"</sheetData></worksheet>")


def first_sheet(content: bytes) -> Iterator[tuple[int, dict[str, str | None], int]]:
    """Yield (row number, text by column letter, yellow cell count) for the first sheet's rows.

    The sheet is parsed incrementally, so a corrupt file may raise after some rows are yielded.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        sheet = ElementTree.fromstring(archive.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        sheet_part = next(
            parts[value] for key, value in sheet.items() if key.endswith("}id")
        )
        namespace = sheet.tag.removesuffix("sheet")
        shared_strings, yellow_styles = [], set()
        if "sharedStrings" in parts:
            shared_strings = list(
                _iter_shared_strings(archive, parts["sharedStrings"], namespace)
            )
        if "styles" in parts:
            yellow_styles = _find_yellow_styles(
                ElementTree.fromstring(archive.read(parts["styles"]))
            )

        pending_ranges, active_ranges, number = (
            sorted(_read_merged_ranges(archive, sheet_part), reverse=True),
            [],
            0,
        )
        for row in _iter_row_elements(_chunks(archive, sheet_part)):
            number, texts = int(row.get("r", number + 1)), _parse_cell_texts(
                row, namespace, shared_strings
            )
            while pending_ranges and pending_ranges[-1][0] <= number:
                active_ranges.append(pending_ranges.pop())
            active_ranges = [bounds for bounds in active_ranges if number <= bounds[1]]
            for bounds in active_ranges:
                _clear_merged_cells(texts, number, *bounds)
            yield number, texts, len(
                [cell for cell in row if cell.get("s") in yellow_styles]
            )


def _iter_shared_strings(
    archive: zipfile.ZipFile, part: str, namespace: str
) -> Iterator[str]:
    """Yield the shared strings in index order, discarding each XML element once it is parsed."""
    with archive.open(part) as stream:
        events = ElementTree.iterparse(stream, ("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == f"{namespace}si":
                yield _parse_rich_text(element, namespace)
                root.clear()


def _chunks(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")


def _iter_row_elements(chunks: Iterable[bytes]) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, removing completed rows from the tree to bound memory."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in chunks:
        parser.feed(chunk)
        rows = next(root.iterfind("*/{*}sheetData"), [])
        yield from rows[:-1]
        del rows[:-1]
    parser.close()
    yield from root.iterfind("*/{*}sheetData/*")


def _read_merged_ranges(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[int, int, str, str]]:
    """Return (top, bottom, left, right) for each merged range.

    This takes a separate pass because a sheet lists its merged ranges after its rows.
    """
    ranges, buffer = [], b""

    def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
        if tag.rpartition(":")[2] == "mergeCell":
            corners = re.findall("([A-Z]+)([0-9]+)", attributes["ref"])
            (left, top), (right, bottom) = corners[0], corners[-1]
            ranges.append((int(top), int(bottom), left, right))

    # A byte search is much faster than parsing. Stripping null bytes handles UTF-16.
    for chunk in _chunks(archive, part):
        if b"mergeCell" in (buffer := buffer[-16:] + chunk.replace(b"\0", b"")):
            parser = expat.ParserCreate()
            parser.StartElementHandler = handle_start_element
            with archive.open(part) as stream:
                parser.ParseFile(stream)
            break
    return ranges


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _find_yellow_styles(styles: ElementTree.Element) -> set[str]:
    colours = (
        fill.find(".//{*}fgColor") for fill in styles.findall("{*}fills/{*}fill")
    )
    yellow_fill_ids = {
        str(index)
        for index, colour in enumerate(colours)
        if colour is not None and colour.get("rgb", "").endswith(YELLOW)
    }
    formats = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in formats if style.get("fillId") in yellow_fill_ids
    }


def _parse_cell_texts(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> dict[str, str | None]:
    texts, column = {}, ""
    for cell in row:
        cell_type = cell.get("t")
        text = (
            _parse_rich_text(cell, namespace)
            if cell_type == "inlineStr"
            else cell.findtext(namespace + "v")
        )
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        column = cell.get("r", "").rstrip(digits) or _next_column(column)
        texts[column] = text or None
    return texts


def _parse_rich_text(element: ElementTree.Element, namespace: str) -> str:
    """Concatenate and unescape a string's plain text and rich text runs, skipping phonetic runs."""
    for phonetic_run in element.iter(namespace + "rPh"):
        phonetic_run.clear()
    text = "".join([run.text or "" for run in element.iter(namespace + "t")])
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _next_column(letters: str) -> str:
    if letters.endswith("Z"):
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"


def _clear_merged_cells(
    texts: dict[str, str | None],
    number: int,
    top: int,
    bottom: int,
    left: str,
    right: str,
) -> None:
    for column in texts:
        in_column_range = (
            (len(left), left) <= (len(column), column) <= (len(right), right)
        )
        if (
            in_column_range
            and top <= number <= bottom
            and (column, number) != (left, top)
        ):
            texts[column] = None
