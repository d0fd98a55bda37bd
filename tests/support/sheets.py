"""Test workbook builders and an independent reference reader for verifying the library's XLSX reads and writes."""

import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from shiftbill.sources.headers import SHEET_LAYOUTS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

ERROR_CELL = object()


def _build_relationships_xml(*relationships):
    body = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{body}</Relationships>'


def build_workbook_from_xml(sheet_data, shared_strings=""):
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, with a decoy second sheet in ``sheet1.xml``."""
    decoy_row = '<row r="1"><c r="A1" t="inlineStr"><is><t>decoy</t></is></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("a", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets><sheet name="Data" sheetId="2" r:id="b"/>'
            '<sheet name="Old" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{decoy_row}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def row_xml(cells):
    """Return row XML without cell references. Strings starting with ``<c`` pass through as raw cell XML."""

    def build_cell_xml(value):
        if value is None:
            return "<c/>"
        if not isinstance(value, str):
            return f"<c><v>{value}</v></c>"
        return (
            value
            if value.startswith("<c")
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return f"<row>{''.join(map(build_cell_xml, cells))}</row>"


def build_workbook(*rows, shared_strings=""):
    return build_workbook_from_xml("".join(map(row_xml, rows)), shared_strings)


def build_upload(layout, *rows, extra_headers=(), **overrides):
    """Build an upload whose sheet has the layout's required headers in order, followed by ``extra_headers``."""
    headers = [*SHEET_LAYOUTS[layout].required.values(), *extra_headers]
    return {
        "file_name": f"{layout}.xlsx",
        "layout": layout,
        "content": build_workbook(headers, *rows),
        **overrides,
    }


def read_sheet(content):
    """Read the first sheet as ``{row number: {column number: text, Decimal or ERROR_CELL}}``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_nodes(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(node, tag):
        raw_text = "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    rel_id = find_nodes("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    (target,) = (
        rel.getAttribute("Target")
        for rel in find_nodes("xl/_rels/workbook.xml.rels", "Relationship")
        if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        extract_text(node, "t") for node in find_nodes("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "": Decimal,
        "s": lambda index: shared_strings[int(index)],
        "e": lambda _: ERROR_CELL,
        "inlineStr": str,
    }
    sheet = {}
    for cell in find_nodes(f"xl/{target}", "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**exponent
            for exponent, letter in enumerate(reversed(letters))
        )
        if raw_value := extract_text(cell, "t") or extract_text(cell, "v"):
            sheet.setdefault(int(row), {})[column] = parsers[cell.getAttribute("t")](
                raw_value
            )
    return sheet


def read_table(path):
    """Read a workbook file as a list of equal-length rows, starting with the header."""
    with open(path, "rb") as file:
        sheet = read_sheet(file.read())
    return [
        tuple(sheet.get(row, {}).get(column) for column in sorted(sheet[1]))
        for row in range(1, max(sheet) + 1)
    ]


def _parse_number(cell, chars_to_remove=""):
    if isinstance(cell, str):
        cleaned_text = cell.translate(dict.fromkeys(map(ord, chars_to_remove))).strip(
            " "
        )
        cell = (
            Decimal(cleaned_text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cleaned_text, re.ASCII)
            else None
        )
    return (
        cell.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if isinstance(cell, Decimal)
        else None
    )


def _parse_date(cell):
    if isinstance(cell, Decimal):
        return date(1899, 12, 30) + timedelta(int(cell))
    date_string = re.split("[ T]", cell.strip(" "))[0] if isinstance(cell, str) else ""
    try:
        return datetime.strptime(
            date_string, "%m/%d/%Y" if "/" in date_string else "%Y-%m-%d"
        ).date()
    except ValueError:
        return None


def _parse_cell(layout, column, cell):
    if column == "work_date":
        return _parse_date(cell)
    if column.endswith(("_rate", "_hours", "_total")):
        return _parse_number(
            cell, "$," if (layout, column) == ("rounded_rates", "pay_rate") else ""
        )
    return None if cell is None or cell is ERROR_CELL else str(cell)


def _validate_upload(upload):
    layout = SHEET_LAYOUTS[upload["layout"]]
    try:
        sheet = read_sheet(upload["content"])
    except zipfile.BadZipFile:
        return {**upload, "status": "unreadable", "bad_header": None, "data_rows": None}
    column_by_header = {
        header: column
        for column, header in sorted(sheet.pop(1, {}).items(), reverse=True)
    }
    missing_header = min(
        set(layout.required.values()) - set(column_by_header), default=None
    )
    forbidden_header = min(set(layout.forbidden) & set(column_by_header), default=None)
    is_week_missing = layout.table == "timesheets" and upload["week_start"] is None
    rows = [
        {
            **upload,
            "sheet_row": row_number,
            **{
                name: _parse_cell(
                    upload["layout"], name, cells.get(column_by_header.get(header))
                )
                for name, header in layout.known.items()
            },
        }
        for row_number, cells in sorted(sheet.items())
    ]
    status = (
        "missing_header"
        if missing_header
        else (
            "column_clash"
            if forbidden_header
            else "no_week" if is_week_missing else "superseded"
        )
    )
    return {
        **upload,
        "status": status,
        "bad_header": missing_header or forbidden_header,
        "data_rows": len(rows),
        "rows": rows,
    }


def judge_uploads(uploads):
    """Validate uploads one at a time and return each with its ``status`` and, if readable, its typed ``rows``."""
    results = [
        _validate_upload(upload)
        for upload in sorted(uploads, key=lambda upload: upload["upload_id"])
    ]
    valid_uploads = sorted(
        (upload for upload in results if upload["status"] == "superseded"),
        key=lambda upload: upload["received_at"],
    )
    for latest_upload in {
        upload["file_name"]: upload for upload in valid_uploads
    }.values():
        latest_upload["status"] = "accepted"
    return results


def get_accepted_rows(uploads, *layouts):
    return [
        row
        for upload in uploads
        if upload["status"] == "accepted" and upload["layout"] in layouts
        for row in upload["rows"]
    ]


def build_corrupt_lzma_workbook():
    """Build a synthetic archive whose first part is LZMA-compressed and then deliberately corrupted."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", str(list(range(200))))
    return buffer.getvalue()[:52] + b"\xff" * 20 + buffer.getvalue()[72:]
