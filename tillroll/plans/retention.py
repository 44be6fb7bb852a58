"""Erase inactive customers from bronze, silver and gold, keeping their orders to preserve profit by category and year."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnull, lit, when

from tillroll.operators.joins import join_dimensions, union_all
from tillroll.plans.gold import get_count_columns, sales_snapshot
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_concurrently
from tillroll.storage import files
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import Table

_PII_COLUMNS = ("customer_id", "customer_name", "country")


def get_customer_data_tables(warehouse: Warehouse) -> Mapping[str, Table]:
    """Return the tables that contain customers or their orders. The bronze tables must have a `landed_at` column."""
    return {
        "bronze_orders": warehouse.table("bronze_orders", "bronze/orders"),
        "bronze_customers": warehouse.table("bronze_customers", "bronze/customers"),
        "silver_customers": warehouse.dimension("customers"),
        "enriched": warehouse.enriched,
        "sales_snapshot": warehouse.snapshot,
    }


@scratch_scope()
def erase_inactive(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """Erase customers for whom no order row or customer record has landed since `cutoff`.

    Their customer records are deleted, and the customer id, name and country on their orders are set to null. Each
    table is updated atomically and active customers' rows never change, so a retry completes a failed run. A full
    build is required before incremental updates can resume.

    Superseded files still contain the erased data. Those written by this application are deleted. This job does not
    own files from earlier applications, so it returns their folders; erasure is complete once those are deleted.
    """
    tables = dict(get_customer_data_tables(warehouse))
    snapshot = tables.pop("sales_snapshot")
    if warehouse.ledger.exists():
        tables["ledger"] = warehouse.ledger
    table_dfs = {
        name: table.read()
        for name, table in {**tables, "sales_snapshot": snapshot}.items()
    }
    customer_stats = materialize(_count_rows_per_customer(table_dfs, cutoff))
    customers = customer_stats.filter("customer_id IS NOT NULL")
    is_active = col("_is_active")
    summary = customers.agg(
        (count_if(is_active) >= count_if(~is_active)).alias("mostly_active"),
        *(bool_or(~is_active & (col(name) > 0)).alias(name) for name in table_dfs),
    ).first()
    # Join against only the smaller group (active or inactive). Unmatched customers belong to the other group.
    smaller_group = materialize(
        customers.filter(is_active != summary.mostly_active).select(
            "customer_id", "_is_active"
        )
    )
    should_retain = isnull("customer_id") | coalesce(
        is_active, lit(summary.mostly_active)
    )

    def erase_from_table(name: str) -> None:
        key_counts = customer_stats.select("customer_id", col(name).alias("_rows"))
        flagged_df = join_dimensions(
            table_dfs[name],
            {"customer_id": smaller_group},
            "left",
            key_counts=key_counts,
        )
        redacted_df = _erase_personal_data(
            flagged_df, should_retain, keep_rows=not name.endswith("customers")
        )
        tables[name].overwrite(redacted_df.select(*table_dfs[name].columns))

    run_concurrently(
        warehouse.spark, erase_from_table, [name for name in tables if summary[name]]
    )
    if summary.sales_snapshot:
        snapshot.overwrite(
            sales_snapshot(warehouse.enriched.read(), get_count_columns(snapshot))
        )
    superseded = [
        folder
        for table in (*tables.values(), snapshot)
        for folder in table.superseded_folders()
    ]
    return [
        folder
        for folder in superseded
        if not files.remove_if_owned(warehouse.spark, folder)
    ]


def _count_rows_per_customer(
    table_dfs: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return one row per customer id, including null, with `_is_active` and a row count named after each table."""

    def select_customer_activity(name: str) -> DataFrame:
        is_recent = (
            col("landed_at") >= cutoff if name.startswith("bronze") else lit(False)
        )
        return table_dfs[name].select(
            "customer_id", lit(name).alias("_table"), is_recent.alias("_is_recent")
        )

    is_active = (count_if("_is_recent") > 0).alias("_is_active")
    row_counts = (count_if(col("_table") == name).alias(name) for name in table_dfs)
    return (
        union_all(map(select_customer_activity, table_dfs))
        .groupBy("customer_id")
        .agg(is_active, *row_counts)
    )


def _erase_personal_data(
    df: DataFrame, should_retain: Column, keep_rows: bool
) -> DataFrame:
    redacted_columns = {
        name: when(should_retain, col(name))
        for name in _PII_COLUMNS
        if name in df.columns
    }
    return df.withColumns(redacted_columns) if keep_rows else df.filter(should_retain)
