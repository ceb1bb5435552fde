"""Read cell text from the active sheet of an XLSX workbook (ECMA-376). Runs inside Spark tasks."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Spreadsheet programs use at most three letters. Five could expand one row to millions of cells.
_COLUMN_LETTERS_PATTERN = re.compile("[A-Z]{1,4}")

_BLOCK_BYTES = 128 * 1024
_STRIPE_ROWS = 2_000
_NUMBERED_ROW_PATTERN = re.compile(rb'<row r="(\d+)"')

# IDs of the built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_TOKEN_PATTERN = re.compile("[ymdhs]", re.IGNORECASE)
_ESCAPED_CHAR_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")

# Exceptions the standard library raises for a truncated, encrypted or otherwise corrupt file.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """The content is not a complete, valid XLSX workbook."""


def iter_active_sheet_rows(
    content: bytes, shard_index: int = 0, num_shards: int = 1
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the zero-based index and the cells of each non-blank row.

    Row stripes are assigned round-robin to ``num_shards`` shards; only ``shard_index`` is yielded.
    Rows are yielded in file order, which may differ from index order.
    """

    def overlaps_shard(first_row: int, last_row: int) -> bool:
        stripes = range(first_row // _STRIPE_ROWS, last_row // _STRIPE_ROWS + 1)
        return not stripes or any(
            stripe % num_shards == shard_index for stripe in stripes
        )

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, reader = _open_active_sheet(archive)
            row_number, seen_rows = 0, set()
            for row in _iter_elements(
                _skip_unwanted_rows(_iter_blocks(archive, sheet_part), overlaps_shard),
                "row",
            ):
                row_number = int(row.get("r", row_number + 1))
                if not overlaps_shard(row_number, row_number):
                    continue
                if row_number < 1 or row_number in seen_rows:
                    raise ValueError(f"there cannot be another row {row_number}")
                seen_rows.add(row_number)
                if cells := reader.cells(row):
                    yield row_number - 1, cells
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


@dataclass(frozen=True)
class _CellReader:
    """Converts cells to text using the workbook's shared strings, date styles and date epoch."""

    shared_strings: list[str]
    date_styles: set[str]
    day_zero: datetime

    def cells(self, row: Element) -> list[str | None]:
        text_by_column, column = {}, 0
        for cell in row:
            address = cell.get("r")
            column = _parse_column_number(address) if address else column + 1
            if text := self._text(cell):
                text_by_column[column] = text
        return [
            text_by_column.get(column)
            for column in range(1, max(text_by_column, default=0) + 1)
        ]

    def _text(self, cell: Element) -> str | None:
        namespace = cell.tag[:-1]
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v")
        if not value:
            return None
        if cell_type == "s":
            return self.shared_strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self.date_styles:
            return self._timestamp(value)
        return value

    def _timestamp(self, days: str) -> str:
        try:
            seconds = math.floor(float(days) * 86_400 + 0.5)
            return (self.day_zero + timedelta(seconds=seconds)).isoformat(" ")
        except (OverflowError, ValueError):
            return days


def _open_active_sheet(archive: zipfile.ZipFile) -> tuple[str, _CellReader]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)

    view = workbook.find("{*}bookViews/{*}workbookView[@activeTab]")
    sheet = workbook.findall("{*}sheets/{*}sheet")[
        0 if view is None else int(view.get("activeTab"))
    ]
    (relationship_id,) = (
        value for name, value in sheet.items() if name.endswith("}id")
    )

    strings_part = parts.get("sharedStrings")
    string_items = (
        _iter_elements(_iter_blocks(archive, strings_part), "si")
        if strings_part
        else ()
    )
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.findall("{*}workbookPr")
    )
    return parts[relationship_id], _CellReader(
        shared_strings=[_extract_text(item) for item in string_items],
        date_styles=(
            _parse_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        ),
        day_zero=datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30),
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in relationships
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _parse_date_styles(xml: bytes) -> set[str]:
    styles = ElementTree.fromstring(xml)
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        )
        is_date_format[custom_format.get("numFmtId")] = bool(
            _DATE_TOKEN_PATTERN.search(format_code)
        )
    format_ids = (style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _iter_blocks(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as xml:
        while block := xml.read(_BLOCK_BYTES):
            yield block


def _skip_unwanted_rows(
    blocks: Iterable[bytes], keep_range: Callable[[int, int], bool]
) -> Iterator[bytes]:
    """Strip unneeded row ranges from sheet XML, since parsing costs far more than decompression.

    Each removed span runs from the start of one numbered row to the start of another, so the XML
    stays well-formed. Out-of-order rows are never removed, and skipping stops at the first comment
    or CDATA section, which could contain arbitrary text.
    """
    can_skip, last_byte = True, b""
    for block in blocks:
        can_skip = can_skip and b"<!" not in last_byte + block
        last_byte = block[-1:]
        row_matches = list(_NUMBERED_ROW_PATTERN.finditer(block)) if can_skip else []
        row_numbers = [int(match[1]) for match in row_matches]
        if (
            row_matches
            and not keep_range(row_numbers[0], row_numbers[-1])
            and row_numbers == sorted(row_numbers)
        ):
            block = block[: row_matches[0].start()] + block[row_matches[-1].start() :]
        yield block


def _iter_elements(blocks: Iterable[bytes], name: str) -> Iterator[Element]:
    """Stream the elements with the given tag name, clearing each after use to save memory."""
    parser = ElementTree.XMLPullParser()
    suffix = "}" + name

    def iter_parsed_elements() -> Iterator[Element]:
        for _, element in parser.read_events():
            if element.tag.endswith(suffix):
                yield element
                element.clear()

    for block in blocks:
        parser.feed(block)
        yield from iter_parsed_elements()
    parser.close()
    yield from iter_parsed_elements()


def _extract_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    namespace = item.tag[:-2]
    text = item.findtext(namespace + "t", "")
    for text_run in item.findall(namespace + "r"):
        text += text_run.findtext(namespace + "t", "")
    if "_x" not in text:
        return text
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    letters = address.rstrip("0123456789").upper()
    if not _COLUMN_LETTERS_PATTERN.fullmatch(letters):
        raise ValueError(f"{address!r} is not a cell address")
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
