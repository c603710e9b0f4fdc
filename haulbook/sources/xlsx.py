"""Minimal executor-side xlsx support: read a workbook's first sheet, or write a new workbook.

Only cell values are preserved. They are interpreted by the Spark expressions in
:mod:`haulbook.sources.workbooks`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import chain
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHEET_ROWS = 1_048_576

# Single-character cell type codes. A date is a serial day number with a date format.
TEXT, NUMBER, DATE, BOOLEAN = "s", "n", "D", "b"
_CELL_TAGS = {
    TEXT: ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
    NUMBER: ('"><v>', "</v></c>"),
    DATE: ('" s="1"><v>', "</v></c>"),
    BOOLEAN: ('" t="b"><v>', "</v></c>"),
}

_BUILT_IN_DATE_FORMATS = ("14", "15", "16", "17", "22")

# Characters that are reserved or invalid in XML. Those without an entity are escaped as _xHHHH_.
_SPECIAL = "[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Sheets that reach this size may exceed 2 GB, so they use ZIP64. Smaller sheets avoid it because
# older spreadsheet applications cannot open ZIP64 files.
_PLAIN_ZIP_SIZE = 1 << 26

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats"
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_LINK = f'<Relationship Id="rId{{}}" Type="{_LINKS}/{{}}" Target="{{}}"/>'
_LINK_LIST = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{{}}</Relationships>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_START = f'{_DECLARATION}<worksheet xmlns="{_MAIN}"><sheetData>'.encode()
_ROW_END = b"</row>"
_SHEET_END = b"</sheetData></worksheet>"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/styles.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PART}"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _LINK_LIST.format(
        _LINK.format(1, "officeDocument", "xl/workbook.xml")
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _LINK_LIST.format(
        _LINK.format(1, "worksheet", "worksheets/sheet1.xml")
        + _LINK.format(2, "styles", "styles.xml")
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN}"><fonts><font><sz val="11"/></font></fonts>'
        '<fills><fill><patternFill patternType="none"/></fill></fills>'
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
        '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}


def read_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None], str]]:
    """Yield the row number, cell values and type codes of each non-empty row in the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_path)
        paths_by_type = dict(relationships.values())
        shared_strings = list(
            map(_extract_text, _elements(archive, paths_by_type.get("sharedStrings")))
        )
        date_styles = _read_date_styles(archive, paths_by_type.get("styles"))
        sheet_rels = [
            relationships[value]
            for sheet in _elements(archive, workbook_path, "sheets")
            for name, value in sheet.items()
            if name.endswith("}id")
        ]
        sheet_path = [path for rel_type, path in sheet_rels if rel_type == "worksheet"][
            0
        ]
        previous_row_number = 0
        for row in _elements(archive, sheet_path, "sheetData"):
            row_number = int(row.get("r", previous_row_number + 1))
            if row_number <= previous_row_number:
                raise ValueError(f"row {row_number} is out of order")
            previous_row_number = row_number
            values, kinds = _parse_cells(row, shared_strings, date_styles)
            if values:
                yield row_number, values, kinds


def render_rows_xml(
    row_numbers: pa.Array,
    cells: pa.ListArray,
    kinds: pa.Array,
    block_starts: np.ndarray,
) -> pa.Array:
    """Render a batch as ``<row>`` elements, starting a new block at each index in ``block_starts``.

    Each row must have one type code per cell, including blank cells.
    """
    widths = pc.list_value_length(cells).to_numpy()
    row_starts = np.cumsum(widths) - widths
    row_indices = np.repeat(np.arange(len(widths)), widths)
    column_indices = np.arange(len(row_indices)) - row_starts[row_indices]
    letters = pa.array(
        map(_column_name, range(widths.max(initial=0))), pa.string()
    ).take(column_indices)
    cell_kinds = pa.array(list("".join(kinds.to_pylist())), pa.string())
    tag_indices = pc.index_in(cell_kinds, pa.array(_CELL_TAGS))
    open_tags, close_tags = (
        pa.array(tags).take(tag_indices) for tags in zip(*_CELL_TAGS.values())
    )

    row_numbers = row_numbers.cast(pa.string())
    texts = _escape_xml(cells.flatten().cast(pa.string()))
    cells_xml = _concat(
        '<c r="', letters, row_numbers.take(row_indices), open_tags, texts, close_tags
    ).fill_null("")
    rows_xml = _concat(
        '<row r="', row_numbers, '">', _join_segments(cells_xml, row_starts), "</row>"
    )
    return _join_segments(rows_xml, block_starts).cast(pa.binary())


def write_sheet(stream: BinaryIO, rows_xml: Iterable[bytes]) -> None:
    """Write a single-sheet workbook from the given ``<row>`` elements."""
    chunks = iter(rows_xml)
    buffer = []
    buffered_bytes = 0
    while buffered_bytes < _PLAIN_ZIP_SIZE and (xml := next(chunks, None)) is not None:
        buffer.append(xml)
        buffered_bytes += len(xml)
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write(f"{_DECLARATION}{xml}".encode())
        with archive.open(
            _SHEET_PART, "w", force_zip64=buffered_bytes >= _PLAIN_ZIP_SIZE
        ) as part:
            part.write(_SHEET_START)
            for xml in chain(buffer, chunks):
                part.write(xml)
            part.write(_SHEET_END)


def split_sheet(content: bytes, size: int) -> Iterator[bytes]:
    """Split the output of :func:`write_sheet` into workbooks of about ``size`` bytes of XML.

    Each split starts with the header row, and row numbers are preserved. A file that is small,
    corrupt or saved by another application is yielded unchanged.
    """
    if not _can_split(content, size):
        yield content
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        _SHEET_PART
    ) as part:
        part.read(len(_SHEET_START))
        header_xml, remainder = b"", b""
        while chunk := part.read(size):
            rows_xml, end_tag, remainder = (remainder + chunk).rpartition(_ROW_END)
            if end_tag:
                buffer = io.BytesIO()
                write_sheet(buffer, [header_xml, rows_xml, end_tag])
                header_xml = header_xml or rows_xml.partition(_ROW_END)[0] + end_tag
                yield buffer.getvalue()


def _can_split(content: bytes, size: int) -> bool:
    expected_prefix = _SHEET_START + b'<row r="1">'
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            _SHEET_PART
        ) as part:
            return (
                archive.getinfo(_SHEET_PART).file_size > size
                and all(
                    archive.read(name) == f"{_DECLARATION}{xml}".encode()
                    for name, xml in _FIXED_PARTS.items()
                )
                and part.read(len(expected_prefix)) == expected_prefix
                and archive.testzip() is None
            )
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception. The error is reported when it is parsed.
        return False


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    return {
        rel.get("Id"): (
            rel.get("Type").rpartition("/")[2],
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in _elements(archive, rels_path)
    }


def _elements(
    archive: zipfile.ZipFile, part_path: str | None, parent_tag: str = ""
) -> Iterator[Element]:
    """Stream the children of a part's root, or of its ``parent_tag`` child, in any namespace."""
    if part_path is None:
        return
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    xpath = f"*/{{*}}{parent_tag}" if parent_tag else "*"
    with archive.open(part_path) as stream:
        while chunk := stream.read(1 << 14):
            parser.feed(chunk)
            for parent in document.findall(xpath):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{xpath}/*")


def _read_date_styles(archive: zipfile.ZipFile, part_path: str | None) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    date_format_ids = set(_BUILT_IN_DATE_FORMATS)
    for custom_format in _elements(archive, part_path, "numFmts"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", without_literals, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    styles = enumerate(_elements(archive, part_path, "cellXfs"))
    return {
        str(index)
        for index, style in styles
        if style.get("numFmtId") in date_format_ids
    }


def _parse_cells(
    row: Element, shared_strings: list[str], date_styles: set[str]
) -> tuple[list[str | None], str]:
    namespace = row.tag.removesuffix("row")
    cell_tag = namespace + "c"
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    values = []
    kinds = ""
    column = -1
    text_tag = namespace + "t"
    for cell in row.iter(cell_tag):
        address = cell.get("r")
        cell_type = cell.get("t", NUMBER)
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        value = None
        for child in cell:
            if child.tag == value_tag:
                value = child.text
            elif child.tag == inline_tag:
                plain_text = child.findtext(text_tag) if len(child) == 1 else None
                value = (
                    plain_text
                    if plain_text and "_x" not in plain_text
                    else _extract_text(child)
                )
        if value and cell_type == "s":
            value = shared_strings[int(value)]
        if not value:
            continue
        if column != len(values):
            if column < len(values):
                raise ValueError(f"cell {address} is out of order")
            values += [None] * (column - len(values))
            kinds = kinds.ljust(column, TEXT)
        if cell_type == NUMBER:
            values.append(_expand_scientific_notation(value))
            kinds += DATE if cell.get("s") in date_styles else NUMBER
        else:
            values.append(value)
            kinds += BOOLEAN if cell_type == BOOLEAN else TEXT
    return values, kinds


@lru_cache(maxsize=1 << 14)
def _column_index(letters: str) -> int:
    if len(letters) == 1:
        return ord(letters) - ord("A")
    if len(letters) not in (2, 3):
        raise ValueError(f"{letters!r} is no column")
    return (_column_index(letters[:-1]) + 1) * 26 + _column_index(letters[-1])


def _column_name(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_name(quotient - 1) if quotient else "") + chr(ord("A") + remainder)


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _join_segments(texts: pa.Array, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(texts)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), "")


def _escape_xml(texts: pa.Array) -> pa.Array:
    def escape_char(match: re.Match) -> str:
        return _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"

    needs_escaping = pc.match_substring_regex(texts, f"{_SPECIAL}|_x").fill_null(False)
    pattern = re.compile(f"{_SPECIAL}|_(?=x[0-9A-Fa-f]{{4}})")
    escaped = [
        pattern.sub(escape_char, text)
        for text in texts.filter(needs_escaping).to_pylist()
    ]
    return pc.replace_with_mask(texts, needs_escaping, pa.array(escaped, pa.string()))


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and decoding ``_xHHHH_`` escapes."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _expand_scientific_notation(number: str) -> str:
    if not number.isdigit() and re.fullmatch(
        r"[+-]?[0-9]+\.?[0-9]*[eE][+-]?[0-9]{1,3}", number
    ):
        return format(Decimal(number), "f")
    return number
