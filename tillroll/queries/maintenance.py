"""Maintenance jobs that update and optimize tables without a full refresh."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.layout import estimate_sort_capacity
from tillroll.operators.profile import stack_tables
from tillroll.plans.gold import (
    backfill_year,
    build_gold,
    replace_and_publish,
    sales_snapshot,
)
from tillroll.plans.incremental import apply_orders, upsert_lines
from tillroll.plans.retention import erase_inactive, get_customer_data_tables
from tillroll.plans.silver import DIMENSIONS, build_silver, cleanse_feed, enrich
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.data import DataFolder
from tillroll.queries.refresh import compute_table_totals
from tillroll.session import run_concurrently
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table
from tillroll.storage.upsert import with_actions

INITIAL_LOAD_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)
ACTIVE_SINCE = datetime(2024, 1, 1, tzinfo=UTC)

_FRAGMENTS_PER_FILE = 5


def upsert_order_lines(
    spark: SparkSession, data_dir: str, first_load_until: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Load initial order lines partitioned by year, upsert late and corrected lines, and report each line's action."""
    initial_df, incremental_df = _split_at_cutoff(
        DataFolder(spark, data_dir).raw("orders"), first_load_until
    )
    table = Warehouse.fresh(spark).table(
        "order_lines", "silver/order_lines", partition_by="order_year"
    )
    upsert_lines(table, initial_df)
    return with_actions(
        table,
        upsert_lines(table, incremental_df).filter("action != 'unchanged'"),
        "row_id",
    )


def snapshot_incremental_update(
    spark: SparkSession, data_dir: str, first_load_until: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Build the enriched table and the snapshot from the initial load, then apply later orders incrementally."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    customers, products = run_concurrently(
        spark, lambda feed: materialize(data.cleansed(feed)), DIMENSIONS
    )
    for batch_df in _split_at_cutoff(data.raw("orders"), first_load_until):
        apply_orders(warehouse, batch_df, customers, products, data.rules)
    return cast_decimals_to_double(warehouse.snapshot.read())


def backfill_one_year(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Build the snapshot using the stored dimensions, then backfill one year using the incoming dimensions."""
    data = DataFolder(spark, data_dir)
    snapshot = Warehouse.fresh(spark).snapshot
    orders = materialize(data.cleansed("orders"))
    snapshot.unclustered().overwrite(
        sales_snapshot(enrich(orders, *map(data.stored, DIMENSIONS)))
    )
    backfill_year(snapshot, orders, *map(data.cleansed, DIMENSIONS), year)
    return cast_decimals_to_double(snapshot.read())


def publish_snapshot_changes(
    spark: SparkSession, data_dir: str, first_load_until: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Build the snapshot from the initial load, rebuild it from all orders, and return the resulting change feed."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    initial_df = cleanse_feed(
        "orders",
        _split_at_cutoff(data.raw("orders"), first_load_until)[0],
        data.rules,
        ["row_no"],
    )
    warehouse.snapshot.unclustered().overwrite(
        sales_snapshot(enrich(initial_df, *map(data.stored, DIMENSIONS)))
    )
    changes_table = warehouse.table("snapshot_changes", "gold/snapshot_changes")
    replace_and_publish(
        warehouse.snapshot, sales_snapshot(data.enriched()), changes_table
    )
    return cast_decimals_to_double(changes_table.read())


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, active_since: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Build all three layers, erase customers with no activity since the cutoff, and return each table's totals."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with()
    tables = get_customer_data_tables(warehouse)
    run_concurrently(
        spark,
        lambda feed: tables[f"bronze_{feed}"].overwrite(data.raw(feed)),
        ["orders", "customers"],
    )
    build_silver(warehouse, data.raw_feeds(), data.rules, ["row_no"])
    build_gold(warehouse)
    erase_inactive(warehouse, active_since)
    return stack_tables(
        {
            name: compute_table_totals(name, table.read(), "customer_id")
            for name, table in tables.items()
        }
    )


def compact_and_cluster(
    spark: SparkSession, data_dir: str, min_files: int = 6
) -> DataFrame:
    """Write the order feed as many small files, compact and cluster it by customer, and report each row's data file."""
    orders = DataFolder(spark, data_dir).raw("orders")
    table = Warehouse.fresh(spark).table(
        "order_rows", "bronze/order_rows", cluster_by=("customer_id",)
    )
    row_count, sort_capacity = estimate_sort_capacity(orders)
    table = _with_target_file_size(table, row_count, min_files)
    rows_per_fragment = max(
        1, min(table.rows_per_file, sort_capacity) // _FRAGMENTS_PER_FILE
    )
    replace(table.unclustered(), rows_per_file=rows_per_fragment).overwrite(orders)
    table.optimize()
    return _with_file_name(
        table.read().select("row_no", "order_id", "customer_id", "product_id", "profit")
    )


def zorder_within_years(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> DataFrame:
    """Write the enriched orders, Z-order each year by customer and category, and report each row's data file.

    Files are sized so that the largest year partition has at least `min_files` files.
    """
    table = Warehouse.fresh(spark).enriched
    table.unclustered().overwrite(DataFolder(spark, data_dir).enriched())
    (max_partition_rows,) = (
        table.read().groupBy("order_year").count().agg(F.max("count")).first()
    )
    _with_target_file_size(table, max_partition_rows or 0, min_files).optimize()
    orders = table.read().select(
        "order_id", "customer_id", "category", "order_year", "profit"
    )
    return _with_file_name(cast_decimals_to_double(orders))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("data_file", input_file_name())


def _split_at_cutoff(
    raw_orders: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("landed_at") < cutoff
    return raw_orders.filter(is_before_cutoff), raw_orders.filter(~is_before_cutoff)


def _with_target_file_size(table: Table, row_count: int, min_files: int) -> Table:
    """Return the table with `rows_per_file` capped so that `row_count` rows span at least `min_files` files."""
    return replace(
        table, rows_per_file=min(table.rows_per_file, max(1, row_count // min_files))
    )
