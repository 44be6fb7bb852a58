"""Table definitions for the bronze, silver and gold layers, including paths and layouts."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.functions.text import to_sql_literal
from tillroll.operators.layout import ROWS_PER_FILE
from tillroll.sources.spec import Source
from tillroll.storage import files
from tillroll.storage.scratch import create_scratch_folder
from tillroll.storage.table import Table

FEEDS = ("orders", "customers", "products")
ID_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}
# Table metadata key listing the upstream table's folders that have already been processed.
BUILT_FROM_KEY = "built_from"

_YEARLY_LAYOUT = {
    "partition_by": "order_year",
    "cluster_by": ("customer_id", "category"),
}


@dataclass(frozen=True)
class Warehouse:
    """A storage location for table files and the catalog database the tables are registered in."""

    spark: SparkSession
    location: str
    database: str
    rows_per_file: int = ROWS_PER_FILE

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        database: str = "retail",
        rows_per_file: int = ROWS_PER_FILE,
    ) -> "Warehouse":
        """Open the warehouse at `location`, creating its database if it does not exist."""
        location = files.qualify_path(spark, location)
        # Dropping a database deletes its folder, so keep that folder separate from the table data.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(f'{location}/_database')}"
        )
        return cls(spark, location, database, rows_per_file)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls.open(
            spark,
            create_scratch_folder(spark, "warehouse", temporary=False),
            f"retail_{uuid.uuid4().hex[:12]}",
        )

    def table(self, name: str, path: str, **table_options) -> Table:
        """Return a table in this warehouse. Database-qualified names and absolute paths are used as is."""
        qualified_name = name if "." in name else f"{self.database}.{name}"
        table_options.setdefault("rows_per_file", self.rows_per_file)
        return Table(
            self.spark,
            qualified_name,
            files.resolve_path(self.location, path),
            **table_options,
        )

    def bronze(self, source: Source) -> Table:
        return self.table(
            source.target.table, source.target.path, format=source.target.format
        )

    def dimension(self, feed: str) -> Table:
        """Return the silver `customers` or `products` table, clustered by id."""
        return self.table(
            f"silver_{feed}", f"silver/{feed}", cluster_by=(ID_COLUMNS[feed],)
        )

    @property
    def ledger(self) -> Table:
        """Cleansed orders with their arrival sequence, including orders with no dimension match."""
        return self.table("order_ledger", "silver/order_ledger")

    @property
    def enriched(self) -> Table:
        """Orders enriched with customer and product attributes."""
        return self.table("enriched", "silver/enriched", **_YEARLY_LAYOUT)

    @property
    def snapshot(self) -> Table:
        """Profit by category, sub-category, customer and year."""
        return self.table("sales_snapshot", "gold/sales_snapshot", **_YEARLY_LAYOUT)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.location}/checkpoints/{stream_name}"
