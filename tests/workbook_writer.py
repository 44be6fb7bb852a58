"""Builds small .xlsx files for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_rows_xml(rows) -> str:
    """Serialize rows to worksheet XML with inline strings and plain numbers, omitting cells that are None."""

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_num}">{"".join(build_cell_xml(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )


def build_workbook(
    sheets: dict[str, str],
    shared_strings: str | None = None,
    styles: str | None = None,
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx workbook from a mapping of sheet name to row XML."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{OFFICE_RELS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in range(1, len(sheets) + 1)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        if shared_strings is not None:
            rels_xml += f'<Relationship Id="text" Type="{OFFICE_RELS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
            )
        if styles is not None:
            rels_xml += f'<Relationship Id="look" Type="{OFFICE_RELS_NS}/styles" Target="styles.xml"/>'
            archive.writestr(
                "xl/styles.xml",
                f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
            )
        date_system_xml = '<workbookPr date1904="1"/>' * from_1904
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}">{date_system_xml}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        )
        for n, rows_xml in enumerate(sheets.values(), 1):
            worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{n}.xml", worksheet_xml)
    return buffer.getvalue()
