"""Tests for erasing inactive customers. All customer data is synthetic."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, collect_rows
from tillroll.operators.rules import load_rules
from tillroll.plans.gold import build_gold, compute_kpi
from tillroll.plans.retention import erase_inactive, get_customer_data_tables
from tillroll.plans.silver import build_silver
from tillroll.storage import files
from tillroll.storage.table import Table

OLD = datetime(2022, 1, 1, tzinfo=UTC)
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def filled(spark, warehouse):
    feeds = {
        "orders": spark.createDataFrame(
            [
                (1, "A", "1/1/2021", "gone", "P", 1.0, OLD),
                (2, "B", "1/1/2021", "stays", "P", 2.0, CUTOFF),
            ],
            [
                "row_no",
                "order_id",
                "order_date",
                "customer_id",
                "product_id",
                "profit",
                "landed_at",
            ],
        ),
        "customers": spark.createDataFrame(
            [(1, "gone", "Ada Quill", "Keth", OLD), (2, "stays", "Bo", "Keth", OLD)],
            ["row_no", "customer_id", "customer_name", "country", "landed_at"],
        ),
        "products": spark.sql(
            "SELECT 1 AS row_no, 'P' AS product_id, 'Yard' AS category, 'Pots' AS sub_category"
        ),
    }
    for feed in ("orders", "customers"):
        get_customer_data_tables(warehouse)[f"bronze_{feed}"].overwrite(feeds[feed])
    build_silver(warehouse, feeds, load_rules(spark), ["row_no"])
    build_gold(warehouse)
    return warehouse


def read_stored_customer_ids(warehouse):
    paths = Path(urlparse(warehouse.location).path).rglob("*.parquet")
    return {
        row.get("customer_id")
        for path in paths
        for row in pq.ParquetFile(path).read().to_pylist()
    } - {None}


def test_rerun_completes_failed_erasure_and_purges_ids_from_all_files(
    filled, monkeypatch
):
    original_publish = Table._publish
    kpi_before = collect_rows(compute_kpi(filled.snapshot.read(), "category_year"))

    def failing_publish(table, *args):
        if table.name.endswith("enriched"):
            raise OSError("power cut")
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_publish", failing_publish)
        erase_inactive(filled, CUTOFF)
    assert filled.enriched.read().filter("customer_id = 'gone'").count() == 1

    assert erase_inactive(filled, CUTOFF) == [] and read_stored_customer_ids(
        filled
    ) == {"stays"}
    assert_rows_equal(compute_kpi(filled.snapshot.read(), "category_year"), kpi_before)
    versions = [table.version() for table in get_customer_data_tables(filled).values()]
    erase_inactive(filled, CUTOFF)
    assert [
        table.version() for table in get_customer_data_tables(filled).values()
    ] == versions


def test_files_from_previous_applications_are_reported_but_not_deleted(
    spark, filled, monkeypatch
):
    monkeypatch.setattr(files, "_OWN_FOLDERS", set())
    remaining = erase_inactive(filled, CUTOFF)
    assert len(remaining) == 6 and all(
        files.exists(spark, folder) for folder in remaining
    )


def test_table_is_scanned_once_to_count_and_once_to_erase(
    spark, filled, no_broadcast, scans_of
):
    orders = get_customer_data_tables(filled)["bronze_orders"]
    orders.overwrite(orders.read().crossJoin(spark.range(15_000)).drop("id"))
    assert (
        sum(
            orders.location in scan
            for scan in scans_of(lambda: erase_inactive(filled, CUTOFF))
        )
        == 2
    )
    assert_rows_equal(
        orders.read().groupBy("customer_id").count(),
        [("stays", 15_000), (None, 15_000)],
    )


@pytest.mark.parametrize("crowd_landed", [OLD, CUTOFF])
def test_edge_case_ids_are_handled_consistently_regardless_of_inactive_ratio(
    spark, filled, no_broadcast, crowd_landed
):
    tables = get_customer_data_tables(filled)
    bulk_ids = [f"C{i}" for i in range(10)]
    edge_cases = [
        (None, OLD),
        (None, CUTOFF),
        ("", OLD),
        ("Stays", OLD),
        ("undated", None),
        ("back", OLD),
        ("back", CUTOFF),
    ]
    records = [
        (9, key, "Cy", "Keth", ts)
        for key, ts in [*edge_cases, *((key, crowd_landed) for key in bulk_ids)]
    ]
    tables["bronze_customers"].append(
        spark.createDataFrame(records * 2, tables["bronze_customers"].read().schema)
    )
    tables["silver_customers"].append(
        spark.sql("SELECT 'Di' AS customer_name, 'not in bronze' AS customer_id")
    )
    erase_inactive(filled, CUTOFF)
    retained_ids = [
        "stays",
        *[None, None, "back", "back", *(bulk_ids if crowd_landed == CUTOFF else [])]
        * 2,
    ]
    assert_rows_equal(
        tables["bronze_customers"].read().select("customer_id"), zip(retained_ids)
    )
    assert_rows_equal(tables["silver_customers"].read(), [("Bo", "stays", "Keth")])
    pii_df = (
        tables["enriched"]
        .read()
        .select("order_id", "customer_id", "customer_name", "country")
    )
    assert_rows_equal(pii_df, [("A", None, None, None), ("B", "stays", "Bo", "Keth")])


def test_only_tables_with_inactive_customers_are_rewritten(spark, filled):
    tables = get_customer_data_tables(filled)
    tables["silver_customers"].append(
        spark.sql("SELECT 'not in bronze' AS customer_id")
    )
    versions_before = {name: table.version() for name, table in tables.items()}
    erase_inactive(filled, OLD)
    assert [
        name
        for name, table in tables.items()
        if table.version() != versions_before[name]
    ] == ["silver_customers"]
