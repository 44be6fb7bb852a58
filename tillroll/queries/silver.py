"""Silver-layer queries for dimension maintenance and order enrichment."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.text import is_non_empty
from tillroll.operators.history import build_version_history
from tillroll.operators.rules import Rule
from tillroll.plans.silver import (
    build_silver,
    cleanse_feed,
    enrich_from_merged,
    enrich_keeping_orphans,
    upsert_dimension,
)
from tillroll.plans.warehouse import FEEDS, ID_COLUMNS, Warehouse
from tillroll.queries.data import DataFolder
from tillroll.reports.customers import join_customers_as_of_landing
from tillroll.storage.upsert import upsert, with_actions

DELIVERY_CUTOFFS = (datetime(2022, 1, 1, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the feeds, upsert both dimensions, and write orders enriched with customer and product attributes."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with()
    build_silver(warehouse, data.raw_feeds(), data.rules, ["row_no"])
    return cast_decimals_to_double(warehouse.enriched.read())


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleansed customers into the stored dimension and return each row with its merge action."""
    return _upsert_dimension(DataFolder(spark, data_dir), "customers")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleansed products into the stored dimension and return each row with its merge action."""
    return _upsert_dimension(DataFolder(spark, data_dir), "products")


def first_load_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product dimension from the first delivery, then upsert each subsequent delivery."""
    data = DataFolder(spark, data_dir)
    table = Warehouse.fresh(spark).dimension("products")
    delivery_index = sum(
        (col("landed_at") >= cutoff).cast("int") for cutoff in DELIVERY_CUTOFFS
    )
    products = data.raw("products").withColumn("delivery", delivery_index + 1)
    for delivery_no in range(1, len(DELIVERY_CUTOFFS) + 2):
        batch_df = products.filter(col("delivery") == delivery_no)
        upsert(
            table,
            cleanse_feed(
                "products", batch_df, data.rules, ["row_no"], also=["delivery"]
            ),
            "product_id",
        )
    return table.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name and country, with a validity period per version."""
    customers = (
        DataFolder(spark, data_dir).raw("customers").filter(is_non_empty("customer_id"))
    )
    table = Warehouse.fresh(spark).table("customer_history", "silver/customer_history")
    table.overwrite(
        build_version_history(
            customers,
            "customer_id",
            ["customer_name", "country"],
            "landed_at",
            "row_no",
        )
    )
    return table.read()


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order row to the customer's country and segment as of the row's landing time."""
    data = DataFolder(spark, data_dir)
    return join_customers_as_of_landing(data.raw("orders"), data.raw("customers"))


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich one line per order and product rather than per order, keeping lines with an unmatched customer or product."""
    data = DataFolder(spark, data_dir)
    line_rules = [*data.rules, Rule("orders", "product_id", "dedup_key")]
    lines = cleanse_feed("orders", data.raw("orders"), line_rules, ["row_no"])
    enriched = enrich_keeping_orphans(
        lines, data.cleansed("customers"), data.cleansed("products")
    )
    return cast_decimals_to_double(enriched).select(
        *("order_id", "product_id", "customer_id", "order_year", "profit"),
        *("customer_found", "customer_name", "country"),
        *("product_found", "category", "sub_category"),
    )


def enrich_with_merged_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders from the upserted dimensions, so that customers and products absent from this delivery still match."""
    data = DataFolder(spark, data_dir)
    cleansed_feeds = {feed: data.cleansed(feed) for feed in FEEDS}
    return cast_decimals_to_double(
        enrich_from_merged(cleansed_feeds, data.stored_dimensions())
    )


def _upsert_dimension(data: DataFolder, feed: str) -> DataFrame:
    warehouse = data.warehouse_with([feed])
    actions = upsert_dimension(warehouse, feed, data.cleansed(feed), data.rules)
    return with_actions(warehouse.dimension(feed), actions, ID_COLUMNS[feed])
