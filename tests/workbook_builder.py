"""Helpers for building small xlsx files in tests."""

from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZipFile

HEADERS = [
    "Дата",
    "Категория товара",
    "Товар",
    "Город",
    "Группа клиентов",
    "Формат точки",
    "Продажи, кг",
]
NEW_YEAR_SERIAL = 45292
"""Excel serial date for 1 January 2024."""

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawXmlCell(str):
    """Raw XML attributes and content, inserted between the cell reference and the closing tag."""


def build_simple_workbook(*daily_sales_kg):
    """Build a workbook with one sale per day, starting on 1 January 2024."""
    rows = [
        [NEW_YEAR_SERIAL + offset, 1, 1, 1, 1, 1, kg]
        for offset, kg in enumerate(daily_sales_kg)
    ]
    return build_workbook([HEADERS, *rows])


def build_workbook(rows, *, inline=False, from_1904=False, positions=True):
    """Return xlsx bytes with ``rows`` in the first worksheet, omitting ``None`` rows and cells.

    An empty second worksheet is stored first in the archive, so file order differs from tab order.
    """
    shared_strings = []

    def build_cell_xml(col_index, row_number, value):
        tag_prefix = (
            f'<c r="{_column_letters(col_index)}{row_number}"' if positions else "<c"
        )
        if isinstance(value, RawXmlCell):
            return f"{tag_prefix}{value}</c>"
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        if inline:
            return f'{tag_prefix} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        (f'<row r="{row_number}">' if positions else "<row>")
        + "".join(
            build_cell_xml(col_index, row_number, value)
            for col_index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
        if row is not None
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f'<workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Sales" sheetId="2" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(""),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml):
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(*relationships):
    relationships_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index > 25 else "") + chr(
        ord("A") + index % 26
    )
