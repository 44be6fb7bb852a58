"""Streaming jobs that replay a full feed in several batches, stopping and restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.profile import stack_tables
from tillroll.plans.silver import DIMENSIONS
from tillroll.plans.warehouse import Warehouse
from tillroll.queries.data import DataFolder
from tillroll.queries.ingestion import with_record_ids
from tillroll.session import LISTING_PARALLELISM_KEY, recommended, run_concurrently
from tillroll.sources.archive import land_archive
from tillroll.sources.spec import load_sources
from tillroll.storage.buckets import BUCKET_COLUMN, Buckets
from tillroll.storage.scratch import materialize, create_scratch_folder
from tillroll.streaming import orders
from tillroll.streaming.customers import (
    BufferedOrderCustomerJoin,
    upsert_latest_customers,
)
from tillroll.streaming.landing import load_files
from tillroll.streaming.replay import NUM_DELIVERIES, delivery_number, replay

_ROWS_PER_BUCKET = 250_000
_MIN_BUCKETS = 4


def stream_load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each JSON order file into bronze exactly once, including files that land while the job is stopped."""
    archive = DataFolder(spark, data_dir).archive("orders")
    warehouse = Warehouse.fresh(spark)
    (source,) = load_sources(
        spark, ["orders"], landing=create_scratch_folder(spark, "landing")
    )
    bronze = warehouse.bronze(source)
    delivery_col = delivery_number(archive, "landed_at")
    with recommended(spark, LISTING_PARALLELISM_KEY):
        for delivery_no in range(NUM_DELIVERIES):
            land_archive(archive.filter(delivery_col == delivery_no), source)
            load_files(
                source, bronze, warehouse.checkpoint("order_files")
            ).awaitTermination()
    records = with_record_ids(bronze.read())
    return records.select(
        "file_id",
        "record_no",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "profit",
    )


def stream_cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the order stream and deduplicate by order id, regardless of how late duplicates arrive."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table("cleansed_orders", "silver/cleansed/orders")
    checkpoint = warehouse.checkpoint("cleansing")
    replay(
        lambda stream_df: orders.append_cleansed(
            stream_df, data.rules, table, checkpoint
        ),
        data.raw("orders").select(*orders.LINE_COLUMNS),
        order_by="row_no",
    )
    return table.read()


def stream_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming order lines from the stored dimensions, routing unmatched lines to a separate table."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    dimensions = [data.stored(feed) for feed in DIMENSIONS]
    sinks = {
        "enriched": warehouse.table(
            "enriched_lines", "silver/enriched_lines", partition_by="order_year"
        ),
        "unmatched": warehouse.table("unmatched_lines", "silver/unmatched_lines"),
    }
    replay(
        lambda stream_df: orders.route_order_lines(
            stream_df, *dimensions, *sinks.values(), warehouse.checkpoint("routing")
        ),
        data.raw("orders").select(*orders.LINE_COLUMNS),
        order_by="row_no",
    )
    return cast_decimals_to_double(
        stack_tables({route: table.read() for route, table in sinks.items()}, "route")
    ).select(
        *("row_no", "order_id", "customer_id", "product_id"),
        *(
            "customer_name",
            "country",
            "category",
            "sub_category",
            "order_year",
            "profit",
            "route",
        ),
    )


def stream_sales_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sales snapshot from the order stream, including late-arriving orders."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    dimensions = run_concurrently(
        spark, lambda feed: materialize(data.cleansed(feed)), DIMENSIONS
    )
    snapshot = Buckets.of(
        warehouse.snapshot,
        "customer_id",
        _choose_bucket_count(dimensions[0]),
        within="order_year",
    )
    checkpoint = warehouse.checkpoint("snapshot")
    replay(
        lambda stream_df: orders.maintain_snapshot(
            stream_df, *dimensions, data.rules, snapshot, checkpoint
        ),
        data.raw("orders").select(*orders.LINE_COLUMNS),
        order_by="row_no",
    )
    return cast_decimals_to_double(snapshot.table.read().drop(BUCKET_COLUMN))


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer stream into the stored dimension, keeping the latest valid record for each customer."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    dimension = Buckets.of(
        warehouse.dimension("customers"),
        "customer_id",
        _choose_bucket_count(data.stored("customers")),
    )
    dimension.overwrite(
        data.stored("customers").withColumn("source_row_no", lit(None).cast("bigint"))
    )
    replay(
        lambda stream_df: upsert_latest_customers(
            stream_df, data.rules, dimension, warehouse.checkpoint("customers")
        ),
        data.raw("customers").select(
            "row_no", "customer_id", "customer_name", "country", "landed_at"
        ),
        order_by="row_no",
    )
    return dimension.table.read().select(
        "customer_id", "customer_name", "country", "source_row_no"
    )


def stream_orders_await_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and customer streams, buffering order rows up to 30 days for a late-arriving customer record."""
    data = DataFolder(spark, data_dir)
    buffered_join = BufferedOrderCustomerJoin(Warehouse.fresh(spark))
    replay(
        buffered_join.start,
        data.raw("orders").select("row_no", "customer_id", "landed_at"),
        data.raw("customers").select("row_no", "customer_id", "landed_at", "country"),
        order_by="landed_at",
    )
    buffered_join.close()
    return buffered_join.settled.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the order feed by landing day: row counts, missing ids, unparseable dates and late rows."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table("feed_health", "gold/feed_health")
    replay(
        lambda stream_df: orders.monitor_feed_health(
            stream_df, table, warehouse.checkpoint("health")
        ),
        DataFolder(spark, data_dir)
        .raw("orders")
        .select("row_no", "order_id", "order_date", "landed_at"),
        order_by="row_no",
    )
    return table.read()


def _choose_bucket_count(customers: DataFrame) -> int:
    return max(_MIN_BUCKETS, customers.count() // _ROWS_PER_BUCKET)
