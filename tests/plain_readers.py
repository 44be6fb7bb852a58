"""Reference readers that parse archived files with the standard library, for comparison with the Spark readers."""

import csv
import io
import json
import math
import re
import zipfile
from dataclasses import dataclass
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

# Expected source columns for each feed.
EXPECTED_COLUMNS = {
    "orders": "Customer ID,Discount,Order Date,Order ID,Price,Product ID,Profit,Quantity,Row ID,Ship Date,Ship Mode",
    "customers": "Customer ID,Customer Name,email,phone,address,Segment,Country,City,State,Postal Code,Region",
    "products": "Product ID,Category,Sub-Category,Product Name,State,Price per product",
}


@dataclass
class ParsedFile:
    file_id: int
    content: bytes
    records: list[dict]
    damaged: bool

    @property
    def columns(self) -> set[str]:
        return {name for record in self.records for name in record}


def get_expected_columns(feed: str) -> list[str]:
    return EXPECTED_COLUMNS[feed].split(",")


def read_archive(data_dir: str, feed: str) -> list[ParsedFile]:
    table, parse = {
        "orders": ("order_files", _parse_json_records),
        "products": ("product_files", _parse_csv_records),
        "customers": ("customer_workbooks", _parse_sheet_records),
    }[feed]
    parsed_files = []
    for row in (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by("file_id").to_pylist()
    ):
        content = (
            row["content"].encode()
            if isinstance(row["content"], str)
            else row["content"]
        )
        try:
            parsed_files.append(
                ParsedFile(
                    row["file_id"],
                    content,
                    parse(content) if content else [],
                    damaged=False,
                )
            )
        except (ValueError, zipfile.BadZipFile, ExpatError):
            parsed_files.append(ParsedFile(row["file_id"], content, [], damaged=True))
    return parsed_files


def parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def number(text: str) -> float | None:
    is_valid = re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_valid else None


def get_typed_value(record: dict, column: str):
    text = record.get(column)
    if text is not None and column in ("Row ID", "Quantity"):
        return parse_long(text)
    if text is not None and column in (
        "Price",
        "Discount",
        "Profit",
        "Price per product",
    ):
        return number(text)
    return text


def _parse_json_records(content: bytes) -> list[dict]:
    document = json.loads(
        content.decode(), parse_int=str, parse_float=str, parse_constant=int
    )
    objects = document if isinstance(document, list) else [document]
    if not all(isinstance(item, dict) for item in objects):
        raise ValueError("Not an array of objects")
    return [
        {
            key: json.dumps(value) if isinstance(value, bool) else value
            for key, value in item.items()
        }
        for item in objects
    ]


def _parse_csv_records(content: bytes) -> list[dict]:
    rows = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        {name: value or None for name, value in row.items() if name} for row in rows
    ]


def _parse_sheet_records(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def get_cell_value(cell) -> str | None:
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        return (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value
        ) or None

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    (sheet,) = (
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet.getAttribute("name") == "Worksheet"
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = [
        {
            re.sub(r"\d", "", cell.getAttribute("r")): get_cell_value(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements(
            f"xl/{targets_by_id[sheet.getAttribute('r:id')]}", "row"
        )
    ]
    return [
        {name: row.get(letter) for letter, name in rows[0].items()}
        for row in rows[1:]
        if any(row.values())
    ]
