"""Helpers to build and parse workbooks independently of the library's reader and writer, and to set up test folders."""

import io
import re
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import chain
from pathlib import Path
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from wattledger.sources.xlsx_reader import Workbook

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def rows_xml(cells: list[list]) -> str:
    """Build row XML with inline strings. Cell references are omitted, so order determines position."""
    cell_template = '<c t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(text)) if text else '<c/>' for text in row)}</row>"
        for row in cells
    )


def workbook(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    date1904: bool = False,
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet parts are numbered in reverse tab order."""

    def build_relationships_xml(targets: list[tuple[str, str]]) -> str:
        template = (
            '<Relationship Id="id{}" Type="' + _RELATIONSHIPS_NS + '/{}" Target="{}"/>'
        )
        return f"<Relationships>{''.join(template.format(n, *target) for n, target in enumerate(targets))}</Relationships>"

    paths = [f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/{path}") for path in paths] + [
        ("styles", "styles.xml"),
        ("sharedStrings", "texts.xml"),
    ]
    workbook_xml = (
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    return build_zip_archive(
        {
            "_rels/.rels": build_relationships_xml(
                [("officeDocument", "xl/workbook.xml")]
            ),
            "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
            "xl/_rels/workbook.xml.rels": build_relationships_xml(targets),
            "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
            "xl/texts.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
        }
        | {
            path: f"<worksheet {MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
            for path, xml in zip(paths, sheets.values())
        }
    )


def read_sample_sheet(
    content: bytes, sheet_name: str | None, null_values: frozenset[str]
) -> tuple[list | None, list[list]]:
    """Return the sheet names (None if unreadable) and one sheet's rows. Assumes the layout of the sample workbooks."""

    def find_elements(part: str, tag: str) -> list:
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type or not raw_value:
            values_by_type = {
                "inlineStr": get_text(cell, "t"),
                "str": raw_value,
                "b": str(raw_value == "1"),
            }
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else values_by_type.get(cell_type, "")
            )
        if cell.getAttribute("s") in ("1", "2", "3"):
            return f"{epoch + timedelta(days=float(raw_value), milliseconds=500):%Y-%m-%d %H:%M:%S}"
        return np.format_float_positional(float(raw_value), trim="-")

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None, []
    archive = zipfile.ZipFile(io.BytesIO(content))
    sheet_names = [
        sheet.getAttribute("name")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    ]
    matching_sheets = [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, sheet.getAttribute("name"))
    ]
    if not matching_sheets:
        return sheet_names or None, []
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    epoch = (
        datetime(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else datetime(1899, 12, 30)
    )
    rows = []
    for cell in find_elements(
        "xl/worksheets/"
        + targets[matching_sheets[0].getAttribute("r:id")].split("/")[-1],
        "c",
    ):
        if (text := parse_cell(cell)) and text not in null_values:
            first_letter, last_letter, row_no = re.fullmatch(
                r"([A-Z]?)([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            rows += [[] for _ in range(int(row_no) - len(rows))]
            column_index = (
                (ord(first_letter or "@") - ord("@")) * 26 + ord(last_letter) - ord("A")
            )
            rows[-1] += [None] * (column_index - len(rows[-1])) + [text]
    return sheet_names, rows


def padded(content: bytes, part: str, marker: str, padding: Iterable[bytes]) -> bytes:
    """Insert XML chunks before `marker` in one workbook part, streaming so the padded part is never fully in memory."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as target:
        for name in source.namelist():
            head, separator, tail = source.read(name).partition(marker.encode())
            with target.open(name, "w") as stream:
                stream.writelines(
                    chain([head], padding if name == part else [], [separator, tail])
                )
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def list_current_files(folder: Path) -> list[str]:
    """Return the sorted relative file paths in a folder, excluding reports, checkpoints and superseded files."""
    paths = (
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )
    return sorted(
        path
        for path in paths
        if not path.startswith(("_report", "_checkpoint", "_superseded"))
    )


def read_written_rows(path: Path) -> list[list]:
    """Read the rows of a workbook written by the library, using the library's own reader."""
    return [cells for _, cells in Workbook(path.read_bytes()).rows("Sheet1")]
