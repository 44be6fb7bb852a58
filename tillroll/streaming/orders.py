"""Streaming jobs on the order feed. Each starts a query that can be stopped and restarted from its checkpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.rules import (
    Rule,
    apply_filters,
    get_key_columns,
    get_table_rules,
)
from tillroll.plans.gold import merge_snapshots, sales_snapshot
from tillroll.plans.silver import (
    FEED_COLUMNS,
    enrich,
    enrich_keeping_orphans,
    with_order_date,
)
from tillroll.reports.feeds import feed_health
from tillroll.storage.buckets import BUCKET_COLUMN, Buckets
from tillroll.storage.scratch import cached
from tillroll.storage.table import Table
from tillroll.streaming.batches import (
    Batch,
    BatchHandler,
    for_each_batch,
    for_each_deduplicated_batch,
)

LINE_COLUMNS = ["row_no", *FEED_COLUMNS["orders"]]


def append_cleansed(
    orders_df: DataFrame,
    rules: Sequence[Rule],
    table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first valid row to arrive for each order, dropping duplicates no matter how late they are."""

    def append_batch(batch: Batch) -> None:
        batch.append_once(table, with_order_date(batch.rows.drop("row_no")))

    return _for_each_new_orders_batch(orders_df, rules, append_batch, checkpoint, every)


def route_order_lines(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    enriched_table: Table,
    unmatched_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct row to `enriched_table` if it matches both dimensions, or else to `unmatched_table`."""

    def route_batch(batch: Batch) -> None:
        with cached(
            enrich_keeping_orphans(
                with_order_date(batch.rows), customers_df, products_df
            )
        ) as lines_df:
            is_matched = col("customer_found") & col("product_found")
            batch.append_once(
                enriched_table,
                lines_df.filter(is_matched).drop("customer_found", "product_found"),
            )
            batch.append_once(unmatched_table, lines_df.filter(~is_matched))

    return for_each_deduplicated_batch(
        orders_df.select(*LINE_COLUMNS),
        ["row_no"],
        "row_no",
        route_batch,
        checkpoint,
        every,
    )


def maintain_snapshot(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    rules: Sequence[Rule],
    snapshot: Buckets,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch's new orders into the sales snapshot, reading and rewriting only the affected buckets.

    When each year is bucketed by customer, a late-arriving order affects only one bucket of its year.
    """

    def merge_batch(batch: Batch) -> None:
        if not batch.is_in(snapshot.table):
            with cached(
                sales_snapshot(
                    enrich(with_order_date(batch.rows), customers_df, products_df)
                )
            ) as increment_df:
                affected_buckets = snapshot.touched_by(increment_df)
                existing_dfs = (
                    [snapshot.table.read(affected_buckets).drop(BUCKET_COLUMN)]
                    if snapshot.table.exists()
                    else []
                )
                snapshot.replace(
                    affected_buckets,
                    merge_snapshots(increment_df, *existing_dfs),
                    batch.note,
                )

    return _for_each_new_orders_batch(orders_df, rules, merge_batch, checkpoint, every)


def monitor_feed_health(
    orders_df: DataFrame, table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the feed's counts per landing day. The state is one row per day, so late data is never dropped."""
    daily_counts_df = feed_health(orders_df)
    return for_each_batch(
        daily_counts_df,
        lambda batch: table.overwrite(batch.rows),
        checkpoint,
        every,
        mode="complete",
    )


def _for_each_new_orders_batch(
    orders_df: DataFrame,
    rules: Sequence[Rule],
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    order_rules = get_table_rules(rules, "orders")
    key_columns = get_key_columns(order_rules, orders_df)
    valid_df = apply_filters(orders_df, order_rules).select(
        *dict.fromkeys([*LINE_COLUMNS, *key_columns])
    )
    return for_each_deduplicated_batch(
        valid_df, key_columns, "row_no", handler, checkpoint, every
    )
