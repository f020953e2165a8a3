"""Executor-side reader that returns the cell values of one .xlsx sheet (ECMA-376) as strings."""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from typing import BinaryIO

from wattledger.sources.xml_parts import (
    Outline,
    CompressedStrings,
    estimate_memory_bytes,
    read_elements,
)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# Memory limit for data that cannot be streamed, such as a single row. File, part and sheet sizes are not limited.
DECODER_MEMORY_BYTES = 256 << 20

# The elements to parse from each part type. Strings are plain or rich-text runs; phonetic hints are skipped.
_RELATIONSHIPS_OUTLINE = Outline(["Relationships/Relationship"])
_WORKBOOK_OUTLINE = Outline(
    ["workbook", "workbook/workbookPr", "workbook/sheets/sheet"]
)
_STYLES_OUTLINE = Outline(["styleSheet/numFmts/numFmt", "styleSheet/cellXfs/xf"])
_SHARED_STRINGS_OUTLINE = Outline(["sst/si"], texts=["sst/si/t", "sst/si/r/t"])
_ROW_PATH = "worksheet/sheetData/row"
_SHEET_OUTLINE = Outline(
    [_ROW_PATH, f"{_ROW_PATH}/c", f"{_ROW_PATH}/c/v"],
    texts=[f"{_ROW_PATH}/c/v", f"{_ROW_PATH}/c/is/t", f"{_ROW_PATH}/c/is/r/t"],
)

# Built-in number formats for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted text, escaped and padding characters, colours and locales within a number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\[\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    # Four letters are enough to exceed the maximum column number.
    for letter in cell_ref[:4].rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_plain_decimal(value: float) -> str:
    """Return the shortest decimal string that round-trips to the same double, without scientific notation."""
    text = repr(value + 0.0)
    return f"{Decimal(text):f}" if "e" in text else text.removesuffix(".0")


def _is_date_format(format_code: str) -> bool:
    symbols = _FORMAT_LITERALS.sub("", format_code).partition(";")[0]
    return bool(re.search("[dmyhs]", symbols, re.IGNORECASE))


class Workbook:
    """An open workbook. Corrupt input raises an error, either on opening or while reading rows.

    Parts of any size are supported. `MemoryError` is raised deterministically if a single tag or row, or
    the sheet names and number formats, would exceed `memory_limit` bytes.
    """

    def __init__(
        self, content: bytes | BinaryIO, memory_limit: int = DECODER_MEMORY_BYTES
    ):
        self._archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        self._memory = memory_limit
        self._sheet_links = {}
        self._from_1904 = False
        workbook_part = self._links("", {"officeDocument"})["officeDocument"]
        name = None
        for name, attributes, _ in self._elements(workbook_part, _WORKBOOK_OUTLINE):
            if name == "workbookPr":
                self._from_1904 |= attributes.get("date1904") in ("1", "true")
            elif name == "sheet":
                (rel_id,) = (
                    value for key, value in attributes.items() if key.endswith(":id")
                )
                self._remember(self._sheet_links, attributes["name"], rel_id)
        if name != "workbook":
            raise ValueError("the document is not a workbook")
        self._parts = self._links(
            workbook_part, {"styles", "sharedStrings", *self._sheet_links.values()}
        )

    @property
    def sheet_names(self) -> list[str]:
        """The sheet names in tab order."""
        return list(self._sheet_links)

    def rows(
        self, sheet: str, null_values: Collection[str] = ()
    ) -> Iterator[tuple[int, list[str | None]]]:
        """Yield (row number, cells starting at column A) for each non-empty row, treating `null_values` as empty."""
        cells = []
        raw_value = ""
        row_no = 0
        column_no = 0
        row_chars = 0
        for name, attributes, text in self._elements(
            self._parts[self._sheet_links[sheet]], _SHEET_OUTLINE
        ):
            if name == "v":
                raw_value = text
            elif name == "c":
                cell_ref = attributes.get("r")
                cell_type = attributes.get("t", "n")
                column_no = (
                    _parse_column_number(cell_ref) if cell_ref else column_no + 1
                )
                text = text if cell_type == "inlineStr" else raw_value
                text = text and self._cell_text(
                    text, cell_type, attributes.get("s", "0")
                )
                if text and text not in null_values:
                    if not 0 < column_no <= MAX_COLUMNS:
                        raise ValueError("a cell lies outside the sheet")
                    if 4 * (row_chars := row_chars + len(text)) > self._memory:
                        raise MemoryError("one of its rows holds too much text")
                    cells += [None] * (column_no - len(cells))
                    cells[column_no - 1] = text
                raw_value = ""
            else:
                previous_row_no = row_no
                row_no = int(attributes.get("r") or row_no + 1)
                if not previous_row_no < row_no <= MAX_ROWS:
                    raise ValueError(f"row {row_no} is out of place")
                if cells:
                    yield row_no, cells
                cells, column_no, row_chars = [], 0, 0

    def _remember(self, lookup: dict[str, str], key: str, value: str) -> None:
        """Store a lookup entry for the lifetime of the workbook and deduct its size from the memory budget."""
        self._memory -= estimate_memory_bytes([key, value]) - estimate_memory_bytes(
            [key, lookup[key]] if key in lookup else []
        )
        if self._memory < 0:
            raise MemoryError("it names too many sheets or formats")
        lookup[key] = value

    def _elements(
        self, part: str, outline: Outline
    ) -> Iterator[tuple[str, dict[str, str], str]]:
        # The format allows no other compression methods, and zipfile would decompress those all at once.
        if self._archive.getinfo(part).compress_type not in (
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        ):
            raise ValueError("a part is neither stored nor deflated")
        with self._archive.open(part) as stream:
            yield from read_elements(stream, outline, self._memory)

    def _links(self, part: str, ids_or_types: set[str]) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by the requested relationship ids and types."""
        folder, name = posixpath.split(part)
        targets = {}
        for _, rel, _ in self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), _RELATIONSHIPS_OUTLINE
        ):
            for key in ids_or_types.intersection(
                [rel.get("Id"), posixpath.basename(rel["Type"])]
            ):
                target = posixpath.normpath(posixpath.join("/", folder, rel["Target"]))
                self._remember(targets, key, target.lstrip("/"))
        return targets

    @cached_property
    def _shared_texts(self) -> CompressedStrings:
        return CompressedStrings(
            text
            for _, _, text in self._elements(
                self._parts["sharedStrings"], _SHARED_STRINGS_OUTLINE
            )
        )

    @cached_property
    def _styles(self) -> tuple[CompressedStrings, dict[str, str]]:
        """The number format id of each style, and a mapping from each known format id to 'date' or ''."""
        format_types = dict.fromkeys(map(str, _DATE_FORMAT_IDS), "date")

        def iter_format_ids() -> Iterator[str]:
            for name, attributes, _ in self._elements(
                self._parts["styles"], _STYLES_OUTLINE
            ):
                format_id = attributes.get("numFmtId", "")
                if name == "xf":
                    yield format_id
                else:
                    self._remember(
                        format_types,
                        format_id,
                        (
                            "date"
                            if _is_date_format(attributes.get("formatCode", ""))
                            else ""
                        ),
                    )

        return (
            CompressedStrings(iter_format_ids() if "styles" in self._parts else []),
            format_types,
        )

    def _is_date_style(self, style_index: str) -> bool:
        format_ids, format_types = self._styles
        try:
            return format_types.get(format_ids[int(style_index)]) == "date"
        except (IndexError, ValueError):
            return False

    def _cell_text(
        self, raw_value: str, cell_type: str, style_index: str
    ) -> str | None:
        if cell_type == "s":
            return _unescape(self._shared_texts[int(raw_value)])
        if cell_type == "n":
            return (
                self._date_text(float(raw_value))
                if self._is_date_style(style_index)
                else _format_plain_decimal(float(raw_value))
            )
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d" and raw_value[4:5] == "-":
            return datetime.fromisoformat(raw_value[:19]).isoformat(" ")
        return None if cell_type == "e" else _unescape(raw_value)

    def _date_text(self, days: float) -> str | None:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except (OverflowError, ValueError):
            return None
