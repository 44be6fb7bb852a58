"""Replay a stored table through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import run_concurrently
from tillroll.storage import files
from tillroll.storage.scratch import create_scratch_folder

NUM_DELIVERIES = 3

# One task reads a whole Parquet row group, so a delivery in a few large files would leave most cores idle.
# The files are read by a single batch, so dictionary encoding is not worth the write cost.
_STAGING_WRITE_OPTIONS = {
    "maxRecordsPerFile": 250_000,
    "parquet.enable.dictionary": False,
}


def replay(
    start_query: Callable[..., StreamingQuery],
    *feed_dfs: DataFrame,
    order_by: str,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of the feeds in `order_by` order, split into deliveries of similar size.

    `start_query` takes one stream per feed and starts a query that stops after processing all available data. It is
    called after each delivery, so the query restarts from its checkpoint every time.
    """
    spark = feed_dfs[0].sparkSession
    folders = run_concurrently(
        spark,
        lambda feed_df: _stage_deliveries(feed_df, order_by, deliveries),
        feed_dfs,
    )
    for index in range(deliveries):
        streams = []
        for feed_df, folder in zip(feed_dfs, folders):
            staged_path = f"{folder}/staged/delivery={index}"
            if files.exists(spark, staged_path):
                files.move(spark, staged_path, f"{folder}/inbox/{index}")
            streams.append(
                spark.readStream.schema(feed_df.schema).parquet(
                    f"{folder}/inbox", recursiveFileLookup=True
                )
            )
        start_query(*streams).awaitTermination()


def delivery_number(
    feed_df: DataFrame, order_by: str, deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return each row's zero-based delivery index. Rows with equal `order_by` values share a delivery."""
    sort_key = col(order_by).cast("double")
    probabilities = [index / deliveries for index in range(deliveries)]
    (quantiles,) = feed_df.agg(percentile_approx(sort_key, probabilities, 100)).first()
    return sum(
        ((sort_key > boundary).cast("int") for boundary in (quantiles or [])[1:]),
        lit(0),
    )


def _stage_deliveries(feed_df: DataFrame, order_by: str, deliveries: int) -> str:
    spark = feed_df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    deliveries_df = feed_df.withColumn(
        "delivery", delivery_number(feed_df, order_by, deliveries)
    )
    deliveries_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(
        f"{folder}/staged", partitionBy="delivery"
    )
    files.make_folder(spark, f"{folder}/inbox")
    if not files.exists(spark, f"{folder}/staged/delivery=0"):
        # An empty feed still needs one batch so that the job creates its tables.
        feed_df.write.parquet(f"{folder}/staged/delivery=0")
    return folder
