"""Helpers for building minimal ``.xlsx`` files with the same structure that spreadsheet applications produce."""

import io
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from nightledger.sources.workbooks import SHEET_HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = list(SHEET_HEADERS.values())


class RawCell(str):
    """Raw cell XML that is written to the worksheet verbatim."""


def workbook(rows, headers=HEADERS, from_1904=False):
    """Return ``.xlsx`` bytes with text stored as shared strings, dates as serial numbers and null cells omitted."""
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = {}
    xml_rows = []
    for row_number, row in enumerate([headers, *rows], 1):
        cells = []
        for column_letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, date):
                value = (datetime.fromisoformat(value.isoformat()) - epoch) / timedelta(
                    days=1
                )
            if isinstance(value, RawCell):
                cells.append(value)
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{column_letter}{row_number}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{column_letter}{row_number}"><v>{value}</v></c>')
        xml_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')

    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    members = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="first" r:id="rId2"/><sheet name="notes" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
