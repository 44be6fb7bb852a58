"""Generate a small test dataset dominated by edge cases.

All names, addresses, phone numbers and corrupt files are synthetic.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.workbook_writer import build_rows_xml, build_workbook

_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "time": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
_ORDER_COLUMNS = """
    row_no:long row_id:long order_id order_date ship_date ship_mode customer_id product_id quantity:long price:double
    discount:double profit:double landed_at:time"""
COLUMNS = {
    "raw_orders": _ORDER_COLUMNS,
    "manual_orders": _ORDER_COLUMNS,
    "raw_customers": "row_no:long customer_id customer_name email phone address segment country city state "
    "postal_code region landed_at:time",
    "raw_products": "row_no:long product_id category sub_category product_name state price_per_product:double "
    "landed_at:time",
    "stored_customers": "customer_id customer_name country",
    "stored_products": "product_id category sub_category",
    "order_files": "file_id:long file_name landed_at:time content",
    "product_files": "file_id:long file_name landed_at:time content",
    "customer_workbooks": "file_id:long file_name landed_at:time content:binary",
    "cleansing_rules": "rule_id:long rule_set table_name column_name rule_text",
}

EDGE_CASE_IDS = [None, "", " ", "  ", "\U0001f600", "\uffee"]
NAMES = [
    *(
        "Ada Quill",
        "Bo",
        "Émile Žák",
        "Ωμέγα",
        "山田 太郎",
        "\U00010400\U00010428",
        "Ada Quill\n",
    )
    * 3,
    *(None, "", " ", "O'Neil", "Anne-Marie", "E\u0301mile", "Ada  Quill", " Ada"),
    *("Ada\u00a0Quill", "R2 D2", "???", "A\tB"),
]
DATES = [
    *(
        "1/2/2021",
        "01/2/2022",
        "21/8/2022",
        "5-8-2023",
        "2023/1/31",
        "2024-02-29",
        "20221231",
        "12/12/2023",
    ),
    *(
        "5 March 2021",
        "05-MAR-2023",
        "may 5, 2024",
        " 3/4/2023 ",
        "2024-11-05T09:30:00",
        "7/6/2024 9:05",
        "10/1/2024",
    ),
    *(
        "2023-02-29",
        "13/13/2022",
        "0/5/2022",
        "1/1/0000",
        "0000-01-01",
        "2022/1-5",
        "3/5/21",
        "Sept 5, 2021",
        "n/a",
    ),
    *("1/2/2021\n", "1/2/2021 9:5", "2023", "", " ", None),
]
HAND_TYPED_DATES = [
    *(
        "Fri 5 Mar 2021",
        "5th of March 2021",
        "Friday, April 14, 2023",
        "Apr. 12th, 21",
        "1-Apr-22",
        "21.8.22",
    ),
    *(
        "2021.01.12",
        "1/1/2024 2:11 PM",
        "2021-01-09T20:40:00+09:00",
        "2021-01-07T08:39:00Z",
        "March 2021",
        "30.2.23",
    ),
]
LENIENT_DATES = [
    *(
        "Sept 5 99",
        "Mar-05-21",
        " 5.  March 2021",
        "2021 March 5th",
        "05MAR2021",
        "21 8 2022",
        "1/1/1903",
        "1/1/1904",
    ),
    *(
        "Sun, 2021-03-05 23:30:07.250 -0800",
        "March 5, 2021 at 2:30 PM",
        "Sept 5",
        "1 2 3",
        "32/1/21",
        "Sept 31 2021",
    ),
]
CATEGORIES = ["Yard", "Yard", "Desk", "desk", "Café ", "", None]
SUB_CATEGORIES = [
    "Pots",
    "Hoses",
    "Pens",
    "Pads, Books",
    "\U0001f600",
    "\uffee",
    " ",
    "",
    None,
]
PRODUCT_NAMES = [
    'Clay Pot, 9"',
    "CLAY POT",
    "Back\\slash Pen",
    "Große Pads",
    "GROSSE PADS",
    "",
    None,
]
PROFITS = [
    1.005,
    -1.005,
    2.675,
    0.004,
    -0.005,
    0.0,
    1e-7,
    12345678.9951,
    19.99,
    -7.5,
    3.0,
    None,
]
LIST_PRICES = [10.0, 10.01, 12.0, 14.0, 0.1, 0.0, -3.0, 1000.0, None]
CUTOFFS = [
    datetime(2022, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
]

RULES = [
    ("finance", "orders", "order_id", "regex:^O-[0-9]"),
    ("finance", "orders", "order_id", "dedup_key"),
    ("finance", "orders", "order_id", "dedup_key"),
    ("finance", "orders", "product_id", "dedup_key"),
    ("finance", "orders", "quantity", "not_empty"),
    ("finance", "orders", "quantity", "regex:1"),
    ("finance", "orders", "profit", "positive"),
    ("finance", "orders", "colour", "not_null"),
    ("finance", "returns", "order_id", "not_null"),
    ("finance", "customers", "country", "not_empty"),
    ("finance", "customers", "country", "not_empty"),
    ("mailing", "customers", "email", "regex:(?i)regex:|@E"),
    ("mailing", "customers", "landed_at", "not_empty"),
    ("mailing", "customers", "phone", "not_null"),
]


def write_data_folder(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Omitted tables are written empty, and missing columns are filled with nulls."""
    for name, columns in COLUMNS.items():
        fields = (column.partition(":") for column in columns.split())
        schema = pa.schema(
            [(column, _TYPES.get(dtype, pa.string())) for column, _, dtype in fields]
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_id(prefix: str, count: int) -> str | None:
        """Generate a skewed ID: about a third of the values are a single hot key."""
        base_id = f"{prefix}-{rng.randrange(count)}"
        return rng.choices(
            [
                f"{prefix}-0",
                base_id,
                base_id.lower(),
                f"{base_id} ",
                choice(EDGE_CASE_IDS),
            ],
            [33, 55, 2, 2, 8],
        )[0]

    def make_feed(count: int, row_factory) -> list[dict]:
        rows = []
        for i in range(count):
            offset = timedelta(
                days=choice([-400, -30, -1, 0, 0, 29, 30, 31]),
                microseconds=choice([-1, 0, 0, 1]),
            )
            rows.append(
                {
                    "row_no": 3 * i + 1,
                    **row_factory(),
                    "landed_at": choice(CUTOFFS) + offset,
                }
            )
        rows += rng.sample(rows, count // 10) + rows[:1] * (count // 10)
        rng.shuffle(rows)
        return rows

    def make_order() -> dict:
        return {
            "row_id": choice([None, 1, *[rng.randrange(900)] * 12]),
            "order_id": make_id("O", 300),
            "order_date": choice(DATES),
            "ship_date": choice(DATES + HAND_TYPED_DATES),
            "ship_mode": choice(["Regular", "REGULAR", "", None]),
            "customer_id": make_id("C", 70),
            "product_id": make_id("P", 30),
            "quantity": choice([1, 1, 2, 3, 0, -1, None]),
            "price": choice(
                [10.0, 10.01, 10.02, 9.99, 11.0, 13.0, 18.0, 0.3, 0.0, -10.0, None]
            ),
            "discount": choice([0.0, 0.0, 0.1, 0.5, 1.0, 1.5, None]),
            "profit": choice(PROFITS),
        }

    def make_manual_order() -> dict:
        order_id = choice(
            [make_id("M", 900), make_id("M", 900), "a\r\n\x00_x000D_ <&>"]
        )
        return {
            **make_order(),
            "order_id": order_id,
            "order_date": choice(DATES + HAND_TYPED_DATES + LENIENT_DATES * 2),
        }

    def make_customer() -> dict:
        email_suffix = rng.randrange(90)
        phone_suffix = rng.randrange(90)
        return {
            "customer_id": make_id("C", 60),
            "customer_name": choice(NAMES),
            "email": choice(
                [
                    f"box{email_suffix}@example.com",
                    f" BOX{email_suffix}@EXAMPLE.COM ",
                    "none",
                    "",
                    None,
                ]
            ),
            "phone": choice(
                [
                    f"555-01{phone_suffix:02d}",
                    f"(555) 01 {phone_suffix:02d}",
                    "#VALUE!",
                    "123456",
                    None,
                    None,
                ]
            ),
            "address": choice(['1 "Quoted" Row\nUnit 2', "x" * 3000, None]),
            "segment": choice(["Household", "household", None]),
            "country": choice(["Vandorra", "Keth", "", None]),
            "region": choice(["Uplands", None]),
        }

    def make_product() -> dict:
        return {
            "product_id": make_id("P", 27),
            "category": choice(CATEGORIES),
            "sub_category": choice(SUB_CATEGORIES),
            "product_name": choice(PRODUCT_NAMES),
            "price_per_product": choice(LIST_PRICES),
        }

    def make_archive(contents: list) -> list[dict]:
        files = enumerate(contents + contents[:1], 8)
        return [
            dict(file_id=n, file_name="a/b:c.gz", landed_at=CUTOFFS[0], content=content)
            for n, content in files
        ]

    return {
        "raw_orders": make_feed(900, make_order),
        "raw_customers": make_feed(220, make_customer),
        "raw_products": make_feed(120, make_product),
        "stored_customers": [
            {
                "customer_id": key,
                "customer_name": choice(NAMES[:3]),
                "country": choice(["Keth", None]),
            }
            for key in [" ", "", *(f"C-{n}" for n in range(0, 68, 2))]
        ],
        "stored_products": [
            {
                "product_id": key,
                "category": choice(CATEGORIES),
                "sub_category": choice(SUB_CATEGORIES),
            }
            for key in [" ", *(f"P-{n}" for n in range(0, 30, 2))]
        ],
        "order_files": make_archive(
            _build_order_files([[make_order() for _ in range(60)] for _ in range(3)])
        ),
        "product_files": make_archive(
            _build_product_files(
                [[make_product() for _ in range(30)] for _ in range(2)]
            )
        ),
        "customer_workbooks": make_archive(
            _build_workbooks([make_customer() for _ in range(120)])
        ),
        "cleansing_rules": [
            dict(
                zip(
                    ("rule_id", "rule_set", "table_name", "column_name", "rule_text"),
                    (rule_id, *rule),
                )
            )
            for rule_id, rule in enumerate(RULES)
        ],
        "manual_orders": make_feed(700, make_manual_order),
    }


def _build_order_files(batches: list[list[dict]]) -> list[str]:
    def to_source_name(name: str) -> str:
        return name.replace("_", " ").title().replace("Id", "ID")

    valid_batches = [
        [{to_source_name(name): value for name, value in row.items()} for row in batch]
        for batch in batches
    ]
    return [
        json.dumps(valid_batches[0], indent=2),
        json.dumps(valid_batches[1], separators=(",", ":"), ensure_ascii=False),
        json.dumps(
            [
                {**row, "Gift Wrap": n % 2 == 0, "Promo-Code Used": None}
                for n, row in enumerate(valid_batches[2])
            ]
        ),
        ' \n{"Order ID": 1.50, "Customer ID": true, "Product ID": 1E3, "Profit": "-2.5e1", "Quantty": 12345678.10}',
        '[{"Order ID": "a\\": 5, \\\\", "Quantity": 2.0, "Row ID": 9223372036854775808, "Price": "$4.20", "v1.x": ""},'
        ' {}, {"Quantity": "-3", "Row ID": -0, "Price": " 4", "Discount": "NaN",'
        ' "Profit": 1e999, "Ship Mode": "\\u00e9"}]',
        json.dumps(valid_batches[0], indent=2)[:-40],
        *(
            "",
            " \n",
            "[]",
            "[\n]\n",
            "{}",
            "null",
            "7",
            '[{"Order ID": "x"}, 1]',
            '[{"Order ID": "x"}, null]',
        ),
        *(
            '[[{"Order ID": "x"}]]',
            '{"Order ID": "x"}\n{"Order ID": "y"}',
            '{"Order ID": "x"}, {"Order ID": "y"}',
        ),
        *('[{"Order ID": "x"}] end', '[{"Order ID": "x"}]]', "[{'Order ID': 'x'}]"),
        *(
            '[{"Profit": NaN}]',
            '[{"Profit": 01}]',
            '[{"Order ID": "x"}],[]] junk',
            '{"Order ID": "x"}],[]] junk',
        ),
        *(
            '{"Order ID": "x"',
            '{"Order ID": "x"}}',
            '[{"Order ID": "x"}]{',
            '[{"Order ID": {"a": [1,]}}]',
        ),
        '[{"Order ID": "cased", "profit": 1, "PROFIT": "2", "": 3}]',
        "",
    ]


def _build_product_files(batches: list[list[dict]]) -> list[str]:
    def render_csv(header: list[str], rows, **dialect) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows([header, *rows])
        return buffer.getvalue()

    header = [
        "Product ID",
        "Category",
        "Sub-Category",
        "Product Name",
        "Price per product",
    ]
    return [
        render_csv(header, (row.values() for row in batches[0]), lineterminator="\n"),
        "\ufeff"
        + render_csv(
            header[::-1],
            (reversed(row.values()) for row in batches[1]),
            quoting=csv.QUOTE_ALL,
        ),
        "Product ID,Prodct Name,In-Stock,Pack,Price per product\n\n"
        'P-90,"a,""b"",",TRUE,6,"4,20"\r\n\r\nP-91\n \n,,,,,x\n"","""",false,-7,1e2',
        "Product ID,In-Stock,Pack,Note\nP-92,1,99999999999999999999,\n",
        *("", "\ufeff", "Product ID,Category\n", "Product ID"),
    ]


def _build_workbooks(customers: list[dict]) -> list[bytes]:
    header = [
        "Customer ID",
        "Customer Name",
        "email",
        "phone",
        "address",
        "Segment",
        "Country",
        "Region",
    ]
    sheet = build_rows_xml([header, *(row.values() for row in customers)])
    valid_workbook = build_workbook(
        {"Cover": build_rows_xml([["Customer ID"], ["C-99"]]), "Worksheet": sheet}
    )
    schema_drift_rows = [
        ["Postal Code", "Cuntry", "Loyalty Tier-Code"],
        [2134, "Keth"],
        [],
        [None, "", 1.5],
    ]
    shared_strings = "<si><t>Customer Name</t></si><si><r><t>Ada </t></r><r><rPr><b/></rPr><t>Quill</t></r></si><si><t/></si>"
    shared_strings_sheet = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row><row r="2"><c r="B2" t="s"><v>2</v></c><c r="C2"/></row>'
        '<row r="9"><c r="B9" t="s"><v>1</v></c></row><row r="10"><c r="AB10"><v>1</v></c></row>'
    )
    return [
        valid_workbook,
        build_workbook({"Worksheet": build_rows_xml(schema_drift_rows)}),
        build_workbook({"Worksheet": shared_strings_sheet}, shared_strings),
        build_workbook({"Worksheet": build_rows_xml([header])}),
        build_workbook({"Worksheet": ""}),
        build_workbook({"Draft": build_rows_xml([header, ["C-1"]])}),
        build_workbook({"Worksheet": build_rows_xml([header, ["C-1"]]) + "<row>"}),
        valid_workbook[: len(valid_workbook) // 2],
        b"",
    ]
