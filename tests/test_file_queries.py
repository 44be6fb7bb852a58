"""Compare queries on archived files with record-by-record reference implementations in plain Python."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from tests.plain_readers import (
    get_expected_columns,
    number,
    read_archive,
    get_typed_value,
    parse_long,
)
from tests.support import assert_rows_equal, connect_duckdb
from tillroll.plans.warehouse import FEEDS
from tillroll.queries import ingestion, refresh, streams
from tillroll.queries.data_sql import parse_date_sql


def normalise_column_name(name):
    return name.replace(" ", "_").replace("-", "_")


def read_feed_records(data_dir, feed):
    return [
        (file.file_id, record_no, record)
        for file in read_archive(data_dir, feed)
        for record_no, record in enumerate(file.records, 1)
    ]


def cleansed(data_dir, feed):
    id_column = f"{feed[:-1].title()} ID"
    records_by_id = {}
    for _, _, record in read_feed_records(data_dir, feed):
        words = (record.get("Customer Name") or "").removesuffix("\n").split(" ")
        if record.get(id_column) and (
            feed != "customers" or all(word.isalpha() for word in words)
        ):
            records_by_id.setdefault(record[id_column], record)
    return records_by_id


def enriched(data_dir):
    orders, customers, products = (cleansed(data_dir, feed) for feed in FEEDS)
    connection = connect_duckdb(data_dir)
    date_strings = pa.array(
        [order.get("Order Date") for order in orders.values()], pa.string()
    )
    connection.register("texts", pa.table({"text": date_strings}))
    years = dict(
        connection.sql(
            f"SELECT text, year({parse_date_sql('text')}) FROM texts"
        ).fetchall()
    )
    return [
        {
            "category": products[order["Product ID"]].get("Category"),
            "sub_category": products[order["Product ID"]].get("Sub-Category"),
            "customer": order["Customer ID"],
            "year": years[order.get("Order Date")],
            "profit": get_typed_value(order, "Profit"),
        }
        for order in orders.values()
        if order.get("Customer ID") in customers and order.get("Product ID") in products
    ]


def total(orders):
    profits = [
        Decimal(repr(order["profit"]))
        for order in orders
        if order["profit"] is not None
    ]
    return (
        float(
            sum(profit.quantize(Decimal("0.01"), ROUND_HALF_UP) for profit in profits)
        )
        if profits
        else None
    )


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        ("orders", ingestion.load_orders_json),
        ("products", ingestion.load_products_csv),
        ("customers", ingestion.load_customers_excel),
    ],
)
def test_load_returns_all_records_with_typed_values(spark, data_dir, feed, query):
    result = query(spark, data_dir)
    assert result.columns == [
        "file_id",
        "record_no",
        *(normalise_column_name(name).lower() for name in get_expected_columns(feed)),
    ]
    assert_rows_equal(
        result,
        [
            (
                file_id,
                record_no,
                *(get_typed_value(record, name) for name in get_expected_columns(feed)),
            )
            for file_id, record_no, record in read_feed_records(data_dir, feed)
        ],
    )


def test_streaming_load_ingests_each_file_exactly_once(spark, data_dir):
    columns = ["Order ID", "Order Date", "Customer ID", "Product ID", "Profit"]
    assert_rows_equal(
        streams.stream_load_order_files(spark, data_dir),
        [
            (*record_key, *(get_typed_value(record, name) for name in columns))
            for *record_key, record in read_feed_records(data_dir, "orders")
        ],
    )


def test_bronze_load_counts_non_null_values_per_column(spark, data_dir):
    expected = []
    for feed in FEEDS:
        records = [record for _, _, record in read_feed_records(data_dir, feed)]
        for position, name in enumerate(get_expected_columns(feed), 1):
            non_null_count = sum(
                get_typed_value(record, name) is not None for record in records
            )
            expected.append(
                (
                    feed,
                    normalise_column_name(name),
                    position,
                    len(records),
                    non_null_count,
                )
            )
        extra_columns = {name for record in records for name in record} - set(
            get_expected_columns(feed)
        )
        expected += [
            (feed, normalise_column_name(name), None, len(records), 0)
            for name in extra_columns
        ]
    assert_rows_equal(ingestion.bronze_load(spark, data_dir), expected)


def test_schema_evolution_preserves_extra_column_values(spark, data_dir):
    assert_rows_equal(
        ingestion.evolve_schema_keep_extras(spark, data_dir),
        [
            (feed, file_id, record_no, normalise_column_name(name), value)
            for feed in FEEDS
            for file_id, record_no, record in read_feed_records(data_dir, feed)
            for name, value in record.items()
            if name not in get_expected_columns(feed) and value is not None
        ],
    )


def test_schema_drift_report_lists_missing_and_extra_columns(spark, data_dir):
    assert_rows_equal(
        ingestion.schema_drift_report(spark, data_dir),
        [
            (
                feed,
                file.file_id,
                name,
                "missing" if name in get_expected_columns(feed) else "extra",
                len(file.records),
            )
            for feed in FEEDS
            for file in read_archive(data_dir, feed)
            for name in file.columns ^ set(get_expected_columns(feed))
            if file.records
        ],
    )


def test_audit_reports_every_landed_file(spark, data_dir):
    expected = []
    for feed in FEEDS:
        first_file_id_by_content = {}
        for file in read_archive(data_dir, feed):
            status = "damaged" if file.damaged else "ok" if file.records else "empty"
            duplicate_of = first_file_id_by_content.get(file.content)
            expected.append(
                (
                    feed,
                    file.file_id,
                    len(file.content),
                    status,
                    len(file.records),
                    duplicate_of,
                )
            )
            first_file_id_by_content.setdefault(file.content, file.file_id)
    assert_rows_equal(ingestion.audit_landed_files(spark, data_dir), expected)


def test_type_inference_selects_narrowest_compatible_type(spark, data_dir):
    type_checks = {
        "boolean": lambda value: value.lower() in ("true", "false"),
        "bigint": lambda value: parse_long(value) is not None,
        "double": lambda value: number(value) is not None,
    }

    def infer_type(values):
        return next(
            (
                data_type
                for data_type, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )

    values_by_file_column = defaultdict(list)
    values_by_column = defaultdict(list)
    for file_id, _, record in read_feed_records(data_dir, "products"):
        for name, value in record.items():
            values_by_file_column[file_id, name] += [value] if value else []
            values_by_column[name] += [value] if value else []
    assert_rows_equal(
        ingestion.infer_column_types(spark, data_dir),
        [
            (
                *key,
                len(values),
                infer_type(values),
                infer_type(values_by_column[key[1]]),
            )
            for key, values in values_by_file_column.items()
        ],
    )


def test_full_refresh_computes_all_four_kpis(spark, data_dir):
    groups = defaultdict(list)
    for order in enriched(data_dir):
        for kpi in ("year", "category_year", "customer", "customer_year"):
            group_values = (
                order[column] if column in kpi else None
                for column in ("category", "customer", "year")
            )
            groups[kpi, *group_values].append(order)
    assert_rows_equal(
        refresh.full_refresh(spark, data_dir),
        [(*group_key, total(orders)) for group_key, orders in groups.items()],
    )


def test_restarted_refresh_matches_uninterrupted_run(spark, data_dir):
    orders = enriched(data_dir)
    groups = {
        (order["category"], order["sub_category"], order["customer"], order["year"])
        for order in orders
    }
    expected = [
        ("enriched", len(orders), total(orders)),
        ("sales_snapshot", len(groups), total(orders)),
    ]
    expected += [
        (f"bronze_{feed}", len(read_feed_records(data_dir, feed)), None)
        for feed in FEEDS
    ]
    for feed in ("customers", "products"):
        stored_ids = {
            row[0]
            for row in connect_duckdb(data_dir)
            .sql(f"SELECT {feed[:-1]}_id FROM stored_{feed}")
            .fetchall()
        }
        expected.append(
            (f"silver_{feed}", len(stored_ids | cleansed(data_dir, feed).keys()), None)
        )
    assert_rows_equal(refresh.full_refresh_restart(spark, data_dir), expected)
