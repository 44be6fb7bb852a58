from decimal import Decimal

import pytest

from tests.support import assert_rows_equal
from tillroll.operators.rules import load_rules
from tillroll.plans.gold import backfill_year, build_gold
from tillroll.plans.incremental import apply_orders
from tillroll.plans.silver import build_silver, cleanse_feed
from tillroll.storage.table import Table

INITIAL_ORDERS = [
    (10, "A", "1/1/2021", "C", "P", 1.0),
    (20, "B", "1/1/2022", "C", "P", 2.0),
    (30, "orphan", "1/1/2021", "nobody", "P", 4.0),
    (40, "D", "1/1/2024", "C", "P", 8.0),
]
INCREMENTAL_ORDERS = [
    (15, "B", "1/1/2023", "C", "P", 16.0),
    (50, "A", "1/1/2021", "C", "P", 32.0),
    (60, "orphan", "1/1/2021", "C", "P", 64.0),
    (70, "another orphan", "1/1/2021", "nobody", "P", 128.0),
    (80, "E", "1/1/2024", "C", "P", 256.0),
]
EXPECTED_TOTALS = [
    (2021, Decimal(1), 1),
    (2023, Decimal(16), 1),
    (2024, Decimal(264), 2),
]


@pytest.fixture
def dimensions(spark):
    return {
        "customers": spark.sql(
            "SELECT 'Bo' AS customer_name, 'C' AS customer_id, 'Keth' AS country"
        ),
        "products": spark.sql(
            "SELECT 'P' AS product_id, 'Yard' AS category, 'Pots' AS sub_category"
        ),
    }


@pytest.fixture
def apply(spark, warehouse, dimensions):
    return lambda rows: apply_orders(
        warehouse,
        create_orders_df(spark, rows),
        *dimensions.values(),
        load_rules(spark)
    )


def create_orders_df(spark, rows):
    return spark.createDataFrame(
        rows,
        ["row_no", "order_id", "order_date", "customer_id", "product_id", "profit"],
    )


def read_totals(warehouse):
    return warehouse.snapshot.read().select("order_year", "total_profit", "order_count")


def test_late_arriving_row_moves_order_without_rewriting_other_partitions(
    warehouse, apply
):
    tables = (warehouse.enriched, warehouse.snapshot)
    apply(INITIAL_ORDERS)
    files_before = [table.read([2021]).inputFiles() for table in tables]
    apply(INCREMENTAL_ORDERS)
    assert_rows_equal(read_totals(warehouse), EXPECTED_TOTALS)
    assert [table.read([2021]).inputFiles() for table in tables] == files_before

    versions = [table.version() for table in tables]
    apply(INCREMENTAL_ORDERS + INITIAL_ORDERS)
    assert [table.version() for table in tables] == versions


@pytest.mark.parametrize("failing", ["sales_snapshot", "enriched", "order_ledger"])
def test_update_can_be_retried_after_partial_failure(
    warehouse, apply, monkeypatch, failing
):
    original_publish = Table._publish

    def publish_or_fail(table, *args):
        if table.name.endswith(failing):
            raise OSError("power cut")
        original_publish(table, *args)

    apply(INITIAL_ORDERS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_publish", publish_or_fail)
        apply(INCREMENTAL_ORDERS)
    apply(INCREMENTAL_ORDERS)
    assert_rows_equal(read_totals(warehouse), EXPECTED_TOTALS)


def test_incremental_updates_and_full_builds_can_be_interleaved(
    spark, warehouse, dimensions, apply
):
    def run_full_build(rows):
        bronze = {
            feed: df.selectExpr("*", "1L AS row_no") for feed, df in dimensions.items()
        }
        build_silver(
            warehouse,
            {**bronze, "orders": create_orders_df(spark, rows)},
            load_rules(spark),
            ["row_no"],
        )
        build_gold(warehouse)

    run_full_build(INITIAL_ORDERS[1:3])
    apply(INITIAL_ORDERS[3:] + INCREMENTAL_ORDERS[2:3])
    run_full_build(INITIAL_ORDERS + INCREMENTAL_ORDERS[2:4])
    apply(INCREMENTAL_ORDERS)
    assert_rows_equal(
        warehouse.snapshot.read().select("order_year", "total_profit"),
        [total[:2] for total in EXPECTED_TOTALS],
    )


def test_new_orders_are_appended_without_reading_existing_enriched_rows(
    warehouse, apply, monkeypatch
):
    apply(INITIAL_ORDERS)
    original_load = Table._load
    existing_folders = warehouse.enriched.version().folders
    loaded_folders = set()

    def spy_on_load(table, folders, schema):
        loaded_folders.update(folders)
        return original_load(table, folders, schema)

    monkeypatch.setattr(Table, "_load", spy_on_load)
    apply(INCREMENTAL_ORDERS[1:])
    assert loaded_folders.isdisjoint(existing_folders)
    assert_rows_equal(
        read_totals(warehouse),
        [EXPECTED_TOTALS[0], (2022, Decimal(2), 1), EXPECTED_TOTALS[2]],
    )


@pytest.mark.parametrize("had_a_ledger", [False, True])
def test_update_rejects_table_overwritten_without_ledger(
    spark, warehouse, apply, had_a_ledger
):
    if had_a_ledger:
        apply(INITIAL_ORDERS)
    warehouse.enriched.unclustered().overwrite(
        spark.sql("SELECT 'A' AS order_id, 2021 AS order_year")
    )
    with pytest.raises(ValueError, match="without a ledger"):
        apply(INCREMENTAL_ORDERS)


def test_empty_backfill_clears_only_target_partition(
    spark, warehouse, dimensions, apply
):
    apply(INITIAL_ORDERS)
    other_year_files = warehouse.snapshot.read([2021, 2024]).inputFiles()
    orders = cleanse_feed(
        "orders",
        create_orders_df(spark, INITIAL_ORDERS[:1]),
        load_rules(spark),
        ["row_no"],
    )
    backfill_year(warehouse.snapshot, orders, *dimensions.values(), 2022)
    assert sorted(warehouse.snapshot.read().inputFiles()) == sorted(other_year_files)
