"""Access to the input data folder, which has a `<table>.parquet` file or directory for each table in `SCHEMAS`."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.rules import Rule, load_rules
from tillroll.plans.silver import DIMENSIONS, cleanse_feed, enrich
from tillroll.plans.warehouse import FEEDS, Warehouse
from tillroll.session import run_concurrently
from tillroll.sources.archive import land_archive
from tillroll.sources.spec import Source, load_sources
from tillroll.storage import files
from tillroll.storage.scratch import create_scratch_folder

_ORDER_SCHEMA = """
    row_no bigint, row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,
    customer_id string, product_id string, quantity bigint, price double, discount double, profit double,
    landed_at timestamp"""

SCHEMAS = {
    # Raw feeds. `row_no` is the position in the feed; rows with the same `row_no` are exact duplicates.
    "raw_orders": _ORDER_SCHEMA,
    "raw_customers": """
        row_no bigint, customer_id string, customer_name string, email string, phone string, address string,
        segment string, country string, city string, state string, postal_code string, region string,
        landed_at timestamp""",
    "raw_products": """
        row_no bigint, product_id string, category string, sub_category string, product_name string, state string,
        price_per_product double, landed_at timestamp""",
    # A second, manually entered order feed whose dates are often free-form.
    "manual_orders": _ORDER_SCHEMA,
    # Existing dimension tables from previous runs.
    "stored_customers": "customer_id string, customer_name string, country string",
    "stored_products": "product_id string, category string, sub_category string",
    # An archived batch of source files, with one JSON, CSV or Excel file per row.
    "order_files": "file_id bigint, file_name string, landed_at timestamp, content string",
    "product_files": "file_id bigint, file_name string, landed_at timestamp, content string",
    "customer_workbooks": "file_id bigint, file_name string, landed_at timestamp, content binary",
    # Team-specific rule sets, with one rule per row.
    "cleansing_rules": "rule_id bigint, rule_set string, table_name string, column_name string, rule_text string",
}

_ARCHIVE_TABLES = {
    "orders": "order_files",
    "customers": "customer_workbooks",
    "products": "product_files",
}


class DataFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            files.resolve_path(self.path, f"{name}.parquet")
        )

    def raw(self, feed: str) -> DataFrame:
        return self.table(f"raw_{feed}")

    def stored(self, feed: str) -> DataFrame:
        return self.table(f"stored_{feed}")

    def archive(self, feed: str) -> DataFrame:
        return self.table(_ARCHIVE_TABLES[feed])

    def raw_feeds(self) -> dict[str, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def stored_dimensions(self) -> dict[str, DataFrame]:
        return {feed: self.stored(feed) for feed in DIMENSIONS}

    @cached_property
    def rules(self) -> list[Rule]:
        """The default cleansing rules bundled with the package."""
        return load_rules(self.spark)

    def cleansed(self, feed: str) -> DataFrame:
        return cleanse_feed(feed, self.raw(feed), self.rules, ["row_no"])

    def enriched(self) -> DataFrame:
        return enrich(*map(self.cleansed, FEEDS))

    def land(self, feeds: Sequence[str] = FEEDS) -> str:
        """Restore the feeds' archived files to a new landing folder, in the layout the default config expects."""
        landing_dir = create_scratch_folder(self.spark, "landing")
        sources = load_sources(self.spark, feeds, landing=landing_dir)
        run_concurrently(
            self.spark,
            lambda source: land_archive(self.archive(source.name), source),
            sources,
        )
        return landing_dir

    def landed_sources(self, feeds: Sequence[str] = FEEDS) -> list[Source]:
        return load_sources(self.spark, feeds, landing=self.land(feeds))

    def warehouse_with(self, dimensions: Sequence[str] = DIMENSIONS) -> Warehouse:
        """Create a warehouse seeded with writable copies of the stored dimensions."""
        warehouse = Warehouse.fresh(self.spark)

        def seed_dimension(feed: str) -> None:
            warehouse.dimension(feed).unclustered().overwrite(self.stored(feed))

        run_concurrently(self.spark, seed_dimension, dimensions)
        return warehouse
