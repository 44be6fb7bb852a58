"""Streaming jobs that consume the customer feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    least,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.text import is_non_empty
from tillroll.operators.dedup import keep_last
from tillroll.operators.joins import join_dimensions, union_all
from tillroll.operators.rules import Rule, apply_filters, get_table_rules
from tillroll.plans.silver import FEED_COLUMNS
from tillroll.plans.warehouse import Warehouse
from tillroll.storage.buckets import BUCKET_COLUMN, Buckets
from tillroll.storage.scratch import cached, materialize
from tillroll.storage.table import Table
from tillroll.streaming.batches import Batch, for_each_batch

_MIN_TIMESTAMP = -(2**63)


def upsert_latest_customers(
    customers_df: DataFrame,
    rules: Sequence[Rule],
    dimension: Buckets,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's latest valid record by `landed_at`, breaking ties by lowest `row_no`.

    The dimension also stores `source_row_no` and `source_landed_at`, so the result does not depend on arrival
    order. Each batch reads and rewrites only the buckets that contain its customers.
    """
    recency = struct("source_landed_at", bitwise_not("source_row_no"))

    def upsert_batch(batch: Batch) -> None:
        if not batch.is_in(dimension.table):
            affected_buckets = dimension.touched_by(batch.rows)
            existing_dfs = (
                [dimension.table.read(affected_buckets).drop(BUCKET_COLUMN)]
                if dimension.table.exists()
                else []
            )
            combined_df = union_all([*existing_dfs, batch.rows]).withColumn(
                "_recency", recency
            )
            dimension.replace(
                affected_buckets,
                keep_last(combined_df, ["customer_id"], ["_recency"]).drop("_recency"),
                batch.note,
            )

    valid_df = apply_filters(customers_df, get_table_rules(rules, "customers"))
    updates_df = valid_df.selectExpr(
        *FEED_COLUMNS["customers"],
        "row_no AS source_row_no",
        "landed_at AS source_landed_at"
    )
    return for_each_batch(updates_df, upsert_batch, checkpoint, every)


@dataclass(frozen=True)
class BufferedOrderCustomerJoin:
    """Joins order rows to their customer's first record, buffering orders for late-arriving customers.

    Both feeds must arrive in `landed_at` order, but either may run ahead. A row is finalized once no future data
    can change its `status`: `known` if the customer record landed first, `waited` if it landed within the `patience`
    timeout, and `expired` otherwise.

    A watermarked stream-stream join would evict old customers and send all rows of a hot key to one task. Instead,
    the state store holds only each customer's first record, and pending orders are buffered in a table.
    """

    warehouse: Warehouse
    patience: timedelta = timedelta(days=30)

    @cached_property
    def settled(self) -> Table:
        return self.warehouse.table("settled_orders", "silver/settled_orders")

    @cached_property
    def waiting(self) -> Table:
        return self.warehouse.table("waiting_orders", "silver/waiting_orders")

    def start(
        self, orders_df: DataFrame, customers_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        record_expr = "struct(landed_at, row_no, country) AS record"
        feeds_df = union_all(
            [
                orders_df.selectExpr(
                    "'orders' AS feed", "row_no", "customer_id", "landed_at"
                ),
                customers_df.selectExpr(
                    "'customers' AS feed", "customer_id", "landed_at", record_expr
                ),
            ]
        )
        # In update mode this emits the first record of each customer that appears in the batch, in either feed.
        first_records_df = (
            feeds_df.filter(is_non_empty("customer_id"))
            .groupBy("customer_id")
            .agg(F.min("record").alias("record"))
        )
        stream_df = union_all([feeds_df.drop("record"), first_records_df])
        return for_each_batch(
            stream_df,
            self._admit,
            self.warehouse.checkpoint("waiting_room"),
            every,
            mode="update",
        )

    def close(self) -> None:
        """Flush the remaining buffered orders. Call this after both feeds have ended."""
        version = self.waiting.version()
        final_batch = Batch(self.waiting.read(), "closing", version.number)
        final_batch.append_once(self.settled, self._outcomes(final_batch.rows))
        self.waiting.overwrite(final_batch.rows.limit(0), version.notes)

    def _admit(self, batch: Batch) -> None:
        """Process one micro-batch. The buffer is written last, so a failed batch retries with the same pending rows."""
        batch_df = materialize(batch.rows)
        if batch.is_in(self.waiting):
            return
        watermarks = self.waiting.version().notes.get(
            "clocks", {"orders": _MIN_TIMESTAMP, "customers": _MIN_TIMESTAMP}
        )
        landed_micros = unix_micros("landed_at")
        for feed, latest_micros in (
            batch_df.filter("feed IS NOT NULL")
            .groupBy("feed")
            .agg(F.max(landed_micros))
            .collect()
        ):
            watermarks[feed] = max(watermarks[feed], latest_micros)

        orders_df = batch_df.filter("feed = 'orders'").select(
            "row_no", "customer_id", "landed_at", "record"
        )
        if self.waiting.exists():
            orders_df = orders_df.unionByName(self.waiting.read())
        first_records_df = batch_df.filter("record IS NOT NULL").selectExpr(
            "customer_id", "record AS first_record"
        )
        joined_df = join_dimensions(
            orders_df, {"customer_id": first_records_df}, "left"
        )
        joined_df = (
            joined_df.withColumn("record", coalesce("first_record", "record"))
            .drop("first_record")
            .distinct()
        )
        # The next batch may have more rows at a feed's latest timestamp, including duplicates or a lower `row_no`.
        decision_micros = least(
            unix_micros("record.landed_at"), landed_micros + self._patience_micros
        )
        is_final = (landed_micros < watermarks["orders"]) & (
            decision_micros < watermarks["customers"]
        )
        with cached(joined_df):
            batch.append_once(self.settled, self._outcomes(joined_df.filter(is_final)))
            self.waiting.overwrite(
                joined_df.filter(~is_final), {**batch.note, "clocks": watermarks}
            )

    def _outcomes(self, joined_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("record.landed_at") - unix_micros("landed_at")
        within_timeout = delay_micros <= self._patience_micros
        return joined_df.select(
            "row_no",
            "customer_id",
            when(delay_micros <= 0, "known")
            .when(within_timeout, "waited")
            .otherwise("expired")
            .alias("status"),
            when(within_timeout, col("record.row_no")).alias("customer_row_no"),
            when(within_timeout, col("record.country")).alias("country"),
        )

    @property
    def _patience_micros(self) -> int:
        return self.patience // timedelta(microseconds=1)
