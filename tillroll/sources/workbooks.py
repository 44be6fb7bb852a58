"""Read Excel workbooks (.xlsx), parsing them on the executors with only the standard library.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million rows, and each
task holds only one workbook's rows at a time.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.cell_formats import CellFormats
from tillroll.sources.records import (
    RECORD_NO,
    file_origin_columns,
    get_metadata_columns,
)

# Serialize this module's code with the task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BATCH = 10_000
_ESCAPE_PATTERN = re.compile("_x(?!D[89A-F])([0-9A-F]{4})_")


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, typed: bool = False
) -> DataFrame:
    """Read the named sheet from each workbook at `path`."""
    return decode_workbooks(
        spark.read.format("binaryFile")
        .load(path)
        .select(*file_origin_columns(), "content"),
        sheet,
        typed,
    )


def decode_workbooks(files: DataFrame, sheet: str, typed: bool = False) -> DataFrame:
    """Parse the non-empty rows below the sheet's header into records.

    Numbers are returned as stored or, if `typed`, according to their cell format (see `CellFormats.text`).
    A workbook that cannot be opened or lacks the sheet is flagged as corrupt.
    """
    metadata_columns = get_metadata_columns(files)
    string_list_type = pa.list_(pa.string())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index, content_scalar in enumerate(batch.column("content")):
                content = content_scalar.as_py()
                try:
                    rows, is_corrupt = (
                        _read_sheet_rows(content, sheet, typed) if content else []
                    ), False
                except _CORRUPT_WORKBOOK_ERRORS:
                    rows, is_corrupt = [], True
                for start in range(1, max(len(rows), 2), _ROWS_PER_BATCH):
                    batch_rows = rows[start : start + _ROWS_PER_BATCH]
                    row_count = len(batch_rows) or 1
                    columns = [
                        pa.repeat(batch.column(name)[file_index], row_count)
                        for name in metadata_columns
                    ] + [
                        pa.array(
                            range(start, start + row_count) if batch_rows else [None],
                            pa.int64(),
                        ),
                        pa.repeat(
                            pa.scalar(
                                rows[0] if batch_rows else None, string_list_type
                            ),
                            row_count,
                        ),
                        pa.array(batch_rows or [None], string_list_type),
                        pa.repeat(is_corrupt, row_count),
                    ]
                    yield pa.record_batch(
                        columns,
                        names=[
                            *metadata_columns,
                            RECORD_NO,
                            "_names",
                            "_values",
                            "_damaged",
                        ],
                    )

    record_schema = f"{RECORD_NO} bigint, _names array<string>, _values array<string>, _damaged boolean"
    return files.mapInArrow(
        decode_batches,
        f"{files.select(*metadata_columns).schema.toNullable().toDDL()}, {record_schema}",
    )


def _read_sheet_rows(content: bytes, sheet: str, typed: bool) -> list[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if any(
            part.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
            for part in archive.infolist()
        ):
            raise zipfile.BadZipFile("Workbooks use no other compression than deflate")
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        part_names = {
            rel.get("Id"): _resolve_part_name(rel.get("Target", ""))
            for rel in relationships
        }
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet_rel_ids = {
            entry.get("name"): rel_id
            for entry in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in entry.items()
            if attribute.endswith("}id")
        }

        def iter_elements(
            rel_id: str, tag: str
        ) -> Iterator[tuple[ElementTree.Element, str]]:
            with archive.open(part_names[rel_id]) as part:
                for _, element in ElementTree.iterparse(part):
                    if element.tag.endswith(tag):
                        yield element, element.tag[: 1 - len(tag)]
                        element.clear()

        def find_rel_ids(rel_type: str) -> list[str]:
            return [
                rel.get("Id")
                for rel in relationships
                if rel.get("Type", "").endswith(f"/{rel_type}")
            ]

        shared_strings = [
            _extract_text(*item)
            for rel_id in find_rel_ids("sharedStrings")
            for item in iter_elements(rel_id, "}si")
        ]
        styles = (
            ElementTree.fromstring(archive.read(part_names[rel_id]))
            for rel_id in find_rel_ids("styles")
        )
        formats = CellFormats(workbook, next(styles, None)) if typed else None
        rows = (
            _parse_row_values(row, namespace, shared_strings, formats)
            for row, namespace in iter_elements(sheet_rel_ids[sheet], "}row")
        )
        return [values for values in rows if any(values)]


def _parse_row_values(
    row: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    formats: CellFormats | None,
) -> list[str | None]:
    values = []
    for cell in row.iterfind(f"{namespace}c"):
        column_number = 0
        for letter in cell.get("r", "").rstrip("0123456789")[:3]:
            column_number = column_number * 26 + ord(letter) - ord("A") + 1
        column_number = column_number or len(values) + 1
        values += [None] * (column_number - len(values))
        cell_type = cell.get("t")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(
                _extract_text(item, namespace)
                for item in cell.findall(f"{namespace}is")
            )
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "b" and value:
            value = "TRUE" if value == "1" else "FALSE"
        elif cell_type in (None, "n") and value and formats:
            value = formats.text(value, cell.get("s", "0"))
        values[column_number - 1] = value or None
    return values


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target))[1:]


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Extract plain or rich text, skipping phonetic guides and decoding Excel's character escapes such as `_x000D_`."""
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
