"""Tests for decoding individual XLSX workbooks. The corrupt files are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lowmark.sources.xlsx import UnreadableWorkbookError, iter_active_sheet_rows
from tests.support.workbooks import build_xlsx_package, build_sheet_xml, build_workbook

STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy/mm/dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    '<xf numFmtId="57"/></cellXfs>'
)
SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> plain </t></si>'
    "<si><r><t>bold</t></r><r><t> rest</t></r><rPh><t>reading aid</t></rPh></si>"
    "<si><t>line_x000D_end _x005F_x000D_</t></si>"
)


def decode(content: bytes) -> list:
    return list(iter_active_sheet_rows(content))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "bold rest"),
        ('<c t="s" s="1"><v>2</v></c>', "line\rend _x000D_"),
        ('<c t="inlineStr"><is><r><t>黑</t></r><r><t>鼓</t></r></is></c>', "黑鼓"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ("<c><f>20+9</f><v>29</v></c>", "29"),
        ('<c t="str"><f>"a"</f><v>a</v></c>', "a"),
        ("<c><v>29.50</v></c>", "29.50"),
        ('<c s="1"><v>45380</v></c>', "2024-03-29 00:00:00"),
        ('<c s="2"><v>45380.4374999999</v></c>', "2024-03-29 10:30:00"),
        ('<c s="2"><v>45380.999999</v></c>', "2024-03-30 00:00:00"),
        ('<c s="3"><v>45380</v></c>', "45380"),
        ('<c s="4"><v>0</v></c>', "1899-12-30 00:00:00"),
        ('<c s="1"><v>1E+30</v></c>', "1E+30"),
    ],
)
def test_decodes_cell_as_text(cell, text):
    assert decode(
        build_xlsx_package(
            [f"<row>{cell}</row>"], strings=SHARED_STRINGS_XML, styles=STYLES_XML
        )
    ) == [(0, [text])]


def test_supports_1904_date_system():
    sheet_xml = '<row><c s="1"><v>1</v></c></row>'
    content = build_xlsx_package(
        [sheet_xml], styles=STYLES_XML, settings='<workbookPr date1904="1"/>'
    )
    assert decode(content) == [(0, ["1904-01-02 00:00:00"])]


@pytest.mark.parametrize("active", [0, 1])
def test_reads_only_active_sheet(active):
    content = build_xlsx_package(
        [build_sheet_xml([[0]]), build_sheet_xml([[1]])], active
    )
    assert decode(content) == [(0, [str(active)])]


def test_blank_rows_and_cells_preserve_positions():
    rows = [["a"], None, ["", ""], [None, "b", "", "c", ""], [None] * 27 + ["AB"]]
    expected = [(0, ["a"]), (3, [None, "b", None, "c"]), (4, [None] * 27 + ["AB"])]
    assert decode(build_workbook(rows)) == expected


@pytest.mark.parametrize("shares", [1, 3])
def test_keeps_rows_out_of_order_or_beyond_excel_limits(shares):
    row_numbers = [5, 2_500, 2_000_000, 2, 4_500, 6]
    content = build_xlsx_package(
        ["".join(f'<row r="{n}"><c r="XFE{n}"><v>1</v></c></row>' for n in row_numbers)]
    )
    rows = [
        row
        for split_index in range(shares)
        for row in iter_active_sheet_rows(content, split_index, shares)
    ]
    assert sorted(rows) == [
        (n - 1, [None] * 16_384 + ["1"]) for n in sorted(row_numbers)
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a zip file",
        build_workbook([["a"]])[:-30],
        build_xlsx_package(["<row><c>"]),
        build_xlsx_package(['<row><c t="s"><v>9</v></c></row>']),
        build_xlsx_package(['<row r="2"/><row r="2"/>']),
        build_xlsx_package(['<row><c r="ZZZZZZ1"><v>1</v></c></row>']),
        build_xlsx_package([""], active=3),
    ],
    ids=["empty", "text", "cut", "xml", "string", "row", "column", "tab"],
)
def test_corrupt_workbook_raises_unreadable_error(content):
    with pytest.raises(UnreadableWorkbookError):
        decode(content)


@pytest.mark.parametrize(
    ("pattern", "replacement"),
    [
        ("^", ""),
        (r'<row r="\d+"', "<row"),
        (r'<row r="\d*[1-8]"', "<row"),
        ("<t>", '<t><![CDATA[<row r="1">]]>'),
    ],
    ids=["numbered", "unnumbered", "partly numbered", "markup in text"],
)
def test_union_of_splits_equals_full_sheet(pattern, replacement):
    rows = [[f"row {number}", number] for number in range(9_000)]
    content = build_xlsx_package([re.sub(pattern, replacement, build_sheet_xml(rows))])
    splits = [
        list(iter_active_sheet_rows(content, split_index, 3))
        for split_index in range(3)
    ]
    assert sorted(row for split in splits for row in split) == decode(content)
    assert [len(split) for split in splits] == [3_999, 3_001, 2_000]


@given(st.data())
def test_single_byte_corruption_decodes_correctly_or_raises_unreadable_error(data):
    content = bytearray(build_workbook([["a", 1], ["b", 2]]))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        assert decode(bytes(content)) == [(0, ["a", "1"]), (1, ["b", "2"])]
    except UnreadableWorkbookError:
        pass


@given(
    st.lists(
        st.lists(st.text("a 黑𠀀<&\"'\n\r\t0", min_size=1), min_size=1, max_size=30)
    )
)
def test_text_round_trips_unchanged(rows):
    assert decode(build_workbook(rows)) == list(enumerate(rows))
