"""XLSX test files built from raw XML, independently of the package's writer."""

import io
import zipfile
from pathlib import Path


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", merged_cells_xml: str = ""
) -> bytes:
    """Build a workbook whose first sheet is not the one stored as sheet1.xml."""
    relationship = '<Relationship Id="{}" Type="http://x.example/{}" Target="{}"/>'
    parts = {
        "_rels/.rels": relationship.format("r1", "officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": relationship.format(
            "r1", "worksheet", "sheet1.xml"
        )
        + relationship.format("r2", "worksheet", "/xl/other.xml")
        + relationship.format("r3", "sharedStrings", "strings.xml"),
        "xl/workbook.xml": '<sheets><sheet r:id="r2"/><sheet r:id="r1"/></sheets>',
        "xl/sheet1.xml": "<sheetData/>",
        "xl/other.xml": f"<sheetData>{rows_xml}</sheetData><mergeCells>{merged_cells_xml}</mergeCells>",
        "xl/strings.xml": shared_strings_xml,
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, xml in parts.items():
            archive.writestr(
                name, f'<root xmlns="urn:main" xmlns:r="urn:links">{xml}</root>'
            )
    return buffer.getvalue()


def inline_string_cell(cell_ref: str, text: str) -> str:
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def content_of(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()
