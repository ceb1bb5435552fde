"""Builders for minimal XLSX test files."""

import io
import zipfile
from collections.abc import Sequence
from pathlib import Path
from xml.sax.saxutils import escape

from lowmark.operators.sheets import LEVEL_SHEET_LAYOUT
from lowmark.schemas import DELIVERY_LINE_SCHEMA

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

LEVEL_HEADER = [
    "Level" if n == "floor" else n.replace("_", " ").title() for n in LEVEL_SHEET_LAYOUT
]


def build_xlsx_package(
    sheets: Sequence[str],
    active: int = 0,
    strings: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build a workbook from the inner XML of its sheets, shared strings and styles."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="id{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'

    sheet_indices = range(len(sheets))
    tabs = "".join(
        f'<sheet name="S{n}" sheetId="{n + 1}" r:id="id{n}"/>' for n in sheet_indices
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{settings}<bookViews>'
        f'<workbookView activeTab="{active}"/></bookViews><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *[("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_indices],
            ("sharedStrings", "/xl/sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for n, rows in enumerate(sheets):
        xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{n}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_sheet_xml(rows: Sequence[Sequence | None]) -> str:
    """Serialize rows to sheet XML, omitting null cells and rows as spreadsheet applications do."""

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell_xml(f"{to_column_letters(index)}{row_number}", value)
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
        if row
    )


def build_workbook(rows: Sequence[Sequence | None]) -> bytes:
    return build_xlsx_package([build_sheet_xml(rows)])


def build_level_workbook(
    report_time: str, black_levels: dict[str, int | str | None]
) -> bytes:
    """Build a level workbook from a mapping of device serial to black toner level."""
    devices = [
        {"customer_name": "Acme", "serial_number": serial, "black_level": level}
        for serial, level in black_levels.items()
    ]
    rows = [[device.get(name) for name in LEVEL_SHEET_LAYOUT] for device in devices]
    return build_workbook(
        [["Printed", "now"], ["Data as of", report_time], LEVEL_HEADER, *rows]
    )


def build_delivery_workbook(*lines: dict) -> bytes:
    return build_workbook(
        [
            ["序号"],
            *[[line.get(name) for name in DELIVERY_LINE_SCHEMA] for line in lines],
        ]
    )


def drop(folder: str, name: str, content: bytes) -> None:
    (Path(folder) / name).write_bytes(content)
