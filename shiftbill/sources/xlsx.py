"""Read and write a single .xlsx file within a task. Supports cell values only, not styles or formulas.

Cell values are interpreted in Spark, by ``intake`` on read and by ``export`` on write.
"""

import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import chain, islice, product
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

TEXT, NUMBER, ERROR = "text", "number", "error"
Cell = tuple[str, str]

_BUFFERED_CHARACTERS = 1 << 25

_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(r"[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})")

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{{}}" Target="{{}}"/></Relationships>'
)
# Package parts shared by every single-sheet workbook, excluding the worksheet itself.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
}


def _read_relationships(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the target paths of the relationships of ``part`` with the given type, keyed by relationship ID."""
    directory, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        for rel in ElementTree.fromstring(
            archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
        if rel.attrib["Type"].endswith(f"/{rel_type}")
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each ``name`` element with its namespace, parsing incrementally to avoid loading the whole part."""
    tag_suffix = f"}}{name}"
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element, element.tag.removesuffix(name)
                element.clear()


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Extract plain or rich text, excluding phonetic runs."""
    runs = (element, *element.findall(f"{namespace}r"))
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _parse_number(raw_value: str) -> Cell:
    """Normalize a numeric cell to fixed-point notation, with no decimal point for integers."""
    value = float(raw_value)
    if not math.isfinite(value):
        return raw_value, ERROR
    return format(Decimal(raw_value).normalize(), "f") if value else "0", NUMBER


def _parse_cell(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return (
            "".join(
                _extract_text(text, namespace)
                for text in cell.findall(f"{namespace}is")
            ),
            TEXT,
        )
    if not raw_value:
        return "", TEXT
    if cell_type == "s":
        return shared_strings[int(raw_value)], TEXT
    if cell_type == "n":
        return _parse_number(raw_value)
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE", TEXT
    return _unescape(raw_value), ERROR if cell_type == "e" else TEXT


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip(digits):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield ``(row_number, {column_number: (text, type)})`` for each non-blank row. Both numbers are 1-based.

    If the workbook is invalid or truncated, decoder errors propagate, possibly after some rows have been yielded.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = _read_relationships(archive, "", "officeDocument").values()
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = [
            _extract_text(text, namespace)
            for part in _read_relationships(
                archive, workbook_part, "sharedStrings"
            ).values()
            for text, namespace in _iter_elements(archive, part, "si")
        ]
        row_number = 0
        for row, namespace in _iter_elements(
            archive,
            _read_relationships(archive, workbook_part, "worksheet")[rel_id],
            "row",
        ):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number < 2**31:
                raise ValueError(f"no sheet has a row {row_number}")
            cells, column = {}, 0
            for element in row.findall(f"{namespace}c"):
                column = _column_number(element.get("r", "")) or column + 1
                cell = _parse_cell(element, namespace, shared_strings)
                if cell[0]:
                    cells[column] = cell
            if cells:
                yield row_number, cells


def _column_names(count: int) -> list[str]:
    names = chain.from_iterable(
        product(ascii_uppercase, repeat=length) for length in (1, 2, 3)
    )
    return ["".join(letters) for letters in islice(names, count)]


def _sheet_xml(rows: Iterable[str]) -> Iterator[str]:
    yield f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'
    names: list[str] = []
    for row_number, row in enumerate(rows, 1):
        if "_x" in row or not row.isprintable():
            row = _NEEDS_ESCAPE_PATTERN.sub(
                lambda match: f"_x{ord(match[0]):04X}_", row
            )
        cells = row.split("<c")[1:]
        names = names or _column_names(len(cells))
        cells_with_refs = [
            f'<c r="{name}{row_number}"{cell}'
            for name, cell in zip(names, cells, strict=True)
            if cell != "/>"
        ]
        yield f'<row r="{row_number}">{"".join(cells_with_refs)}</row>'
    yield "</sheetData></worksheet>"


def write_workbook(target: BinaryIO, rows: Iterator[str]) -> None:
    """Stream a single-sheet workbook. Each row is the XML for the same number of cells, without cell references."""
    # The ZIP format must be chosen before the sheet is written. Some older programs cannot open ZIP64, so skip
    # it when the whole sheet fits in the buffer and is therefore known to be small.
    sheet_xml = _sheet_xml(rows)
    buffered_chunks = []
    buffered_size = 0
    while buffered_size <= _BUFFERED_CHARACTERS and (chunk := next(sheet_xml, None)):
        buffered_chunks.append(chunk)
        buffered_size += len(chunk)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write(f"{_XML_DECLARATION}{xml}".encode())
        sheet = archive.open(
            "xl/worksheets/sheet1.xml",
            "w",
            force_zip64=buffered_size > _BUFFERED_CHARACTERS,
        )
        with io.TextIOWrapper(sheet, encoding="utf-8", newline="") as writer:
            writer.writelines(chain(buffered_chunks, sheet_xml))
