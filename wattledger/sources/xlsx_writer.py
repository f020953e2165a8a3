"""Executor-side writer that builds a single-sheet .xlsx workbook (ECMA-376) from independently compressed chunks."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Sequence
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
# The parts of a minimal valid package, excluding the worksheet.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}
_RAW_DEFLATE = -zlib.MAX_WBITS
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Characters invalid in XML are escaped as _xHHHH_, as is the underscore of literal text that resembles an escape.
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f]|[" + chr(0xFFFE) + chr(0xFFFF) + "]"
_NEEDS_ESCAPE = re.compile(_INVALID_XML_CHARS + "|_(?=x[0-9A-Fa-f]{4})")


def _escape(strings: pa.Array) -> pa.Array:
    if pc.any(pc.match_substring_regex(strings, _INVALID_XML_CHARS + "|_x")).as_py():
        escaped = (
            _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text or "")
            for text in strings.to_pylist()
        )
        strings = pa.array(escaped, pa.string())
    for character, entity in _ENTITIES.items():
        strings = pc.replace_substring(strings, character, entity)
    return strings


def rows_xml(columns: Sequence[pa.Array], row_numbers: pa.Array) -> pa.Array:
    """Serialise each row of up to 26 columns to XML, omitting empty and null cells.

    Doubles become numeric cells. Strings are stored inline, so they are never interpreted as formulas.
    """
    row_no = row_numbers.cast(pa.string())
    cells = []
    for column_index, column in enumerate(columns):
        text = column.cast(pa.string())
        if pa.types.is_floating(column.type):
            fragments = ('"><v>', text, "</v></c>")
        else:
            fragments = (
                '" t="inlineStr"><is><t xml:space="preserve">',
                _escape(text),
                "</t></is></c>",
            )
        cell = pc.binary_join_element_wise(
            f'<c r="{ascii_uppercase[column_index]}', row_no, *fragments, ""
        )
        cells.append(pc.if_else(pc.equal(text.fill_null(""), ""), "", cell))
    return pc.binary_join_element_wise(
        '<row r="', row_no, '">', *cells, "</row>", ""
    ).cast(pa.binary())


def header_xml(header: Sequence[str]) -> bytes:
    """Serialise the header to XML as row 1."""
    return rows_xml([pa.array([name]) for name in header], pa.array([1]))[0].as_py()


def deflate(xml: bytes, last: bool = False) -> bytes:
    """Compress a chunk of sheet XML so that chunks can be concatenated into a single DEFLATE stream."""
    compressor = zlib.compressobj(level=3, wbits=_RAW_DEFLATE)
    return compressor.compress(xml) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_SYNC_FLUSH
    )


def pack_workbook(row_chunks: Iterable[bytes]) -> bytes:
    """Build a workbook from rows compressed by `deflate`. It has no timestamp, so retries produce identical bytes."""
    opening_xml = f'{_XML_DECLARATION}<worksheet xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>'
    chunks = [
        deflate(opening_xml.encode()),
        *row_chunks,
        deflate(b"</sheetData></worksheet>", last=True),
    ]
    size = checksum = 0
    for xml in map(zlib.decompressobj(_RAW_DEFLATE).decompress, chunks):
        size = size + len(xml)
        checksum = zlib.crc32(xml, checksum)
    needs_zip64 = size > zipfile.ZIP64_LIMIT

    buffer = io.BytesIO()
    sheet_info = zipfile.ZipInfo(_SHEET_PART)
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in _STATIC_PARTS.items():
            archive.writestr(
                zipfile.ZipInfo(name), _XML_DECLARATION + xml, zipfile.ZIP_DEFLATED
            )
        # zipfile does not accept precompressed data, so store it as is, then patch the header to mark it deflated.
        with archive.open(sheet_info, "w", force_zip64=needs_zip64) as stream:
            stream.writelines(chunks)
        sheet_info.compress_type, sheet_info.file_size, sheet_info.CRC = (
            zipfile.ZIP_DEFLATED,
            size,
            checksum,
        )
        buffer.seek(sheet_info.header_offset)
        buffer.write(sheet_info.FileHeader(needs_zip64))
    return buffer.getvalue()
