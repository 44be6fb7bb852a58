"""End-to-end refresh jobs, from landed files to the KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.profile import stack_tables
from tillroll.plans.gold import COUNT_EXPRESSIONS, GRAIN, build_gold
from tillroll.plans.refresh import Refresh, refresh_kpis
from tillroll.plans.silver import DIMENSIONS, build_ledger_entries, store_enriched
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.data import DataFolder

_PROFIT_COLUMNS = {"enriched": "profit", "sales_snapshot": "total_profit"}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landed CSV, JSON and Excel files through bronze, silver and gold, and return the four profit KPIs."""
    return refresh_kpis(
        Warehouse.fresh(spark), landing=DataFolder(spark, data_dir).land()
    )


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh between its two dimension upserts, resume from persisted state, and return per-table totals."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with()
    landing = data.land()
    interrupted_run = Refresh(warehouse, landing=landing)
    interrupted_run.run(stop_after="silver_customers")

    reopened_warehouse = Warehouse.open(spark, warehouse.location, warehouse.database)
    resumed_run = Refresh(
        reopened_warehouse, landing=landing, run_id=interrupted_run.run_id
    )
    resumed_run.run()
    return stack_tables(
        {
            name: compute_table_totals(name, table.read())
            for name, table in resumed_run.tables().items()
        }
    )


def refresh_hand_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run manually entered orders through silver and gold, parsing free-form dates to assign the correct order year."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    orders = build_ledger_entries(
        data.table("manual_orders"), data.rules, ["row_no"], free_form_dates=True
    )
    warehouse.ledger.overwrite(orders)
    store_enriched(
        warehouse.ledger, warehouse.enriched, *map(data.cleansed, DIMENSIONS)
    )
    build_gold(warehouse)
    return cast_decimals_to_double(
        warehouse.snapshot.read().select(*GRAIN, *COUNT_EXPRESSIONS, "total_profit")
    )


def compute_table_totals(table_name: str, df: DataFrame, *group_by: str) -> DataFrame:
    """Return a stage table's `row_count` and `total_profit`, which is null unless it stores profit rounded to cents."""
    total_profit = F.sum(_PROFIT_COLUMNS.get(table_name, lit(None))).cast("double")
    return df.groupBy(*group_by).agg(
        count("*").alias("row_count"), total_profit.alias("total_profit")
    )
