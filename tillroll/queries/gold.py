"""The sales snapshot and the four profit KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.gold import build_gold, compute_kpi, sales_snapshot
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.data import DataFolder


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot of profit by category, sub-category, customer and year from the enriched table."""
    warehouse = Warehouse.fresh(spark)
    warehouse.enriched.unclustered().overwrite(DataFolder(spark, data_dir).enriched())
    build_gold(warehouse)
    return cast_decimals_to_double(warehouse.snapshot.read())


def kpi_profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per order year."""
    return compute_kpi(_materialize_snapshot(spark, data_dir), "year")


def kpi_profit_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per product category and order year."""
    return compute_kpi(_materialize_snapshot(spark, data_dir), "category_year")


def kpi_profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer across all years."""
    return compute_kpi(_materialize_snapshot(spark, data_dir), "customer")


def kpi_profit_by_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer and order year."""
    return compute_kpi(_materialize_snapshot(spark, data_dir), "customer_year")


def _materialize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot and read it from the catalog. Clustering is skipped because a KPI does a single full scan."""
    snapshot = Warehouse.fresh(spark).snapshot.unclustered()
    snapshot.overwrite(sales_snapshot(DataFolder(spark, data_dir).enriched()))
    return spark.table(snapshot.name)
