"""Approximate aggregations for metrics whose exact computation would shuffle every id."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.warehouse import ID_COLUMNS, Warehouse
from tillroll.queries.data import DataFolder
from tillroll.reports.estimates import (
    estimate_activity,
    find_frequent_values,
    build_monthly_sketches,
    estimate_profit_quantiles,
)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct customer and order counts for each period."""
    sketch_table = Warehouse.fresh(spark).table(
        "monthly_activity", "gold/monthly_activity"
    )
    sketch_table.overwrite(
        build_monthly_sketches(DataFolder(spark, data_dir).raw("orders"))
    )
    return estimate_activity(sketch_table.read())


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order line profit quantiles for each category."""
    data = DataFolder(spark, data_dir)
    return estimate_profit_quantiles(data.raw("orders"), data.raw("products"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order, customer and product ids that each account for at least 0.5% of the order feed."""
    return find_frequent_values(
        DataFolder(spark, data_dir).raw("orders"), list(ID_COLUMNS.values())
    )
