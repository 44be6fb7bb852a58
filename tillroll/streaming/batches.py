"""Write streaming micro-batches to tables with exactly-once semantics.

Per-key state is kept in Spark's RocksDB state store, so each micro-batch looks up only its own keys instead of
scanning a table.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import (
    AQE_CACHED_PLANS_KEY,
    AQE_ENABLED_KEY,
    STATE_CHANGELOG_KEY,
    STATE_STORE_PROVIDER_KEY,
    recommended,
)
from tillroll.storage import files
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import Table


@dataclass(frozen=True)
class Batch:
    """One micro-batch. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        """Progress marker to store with this batch's writes, so data and progress are committed atomically."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        return table.version().notes.get(self.stream_id, -1) >= self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append `df` unless this batch is already committed, then compact to bound the table's folder count."""
        if not self.is_in(table):
            table.append(df, self.note)
        table.merge_small_folders()


BatchHandler = Callable[[Batch], None]


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start the query with trigger interval `every`, such as `1 minute`, or with `availableNow` if it is unset.

    For a stateful stream, `handler` must evaluate the batch's rows exactly once, even when the batch is replayed.
    An `availableNow` query checkpoints state as RocksDB snapshots, so the next run has no changelog to replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            files.read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope():
            handler(Batch(batch_df, stream_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    state_conf_keys = (
        [STATE_STORE_PROVIDER_KEY, STATE_CHANGELOG_KEY]
        if every
        else [STATE_STORE_PROVIDER_KEY]
    )
    # Micro-batches run in a clone of the session, created when the query starts.
    with recommended(stream_df.sparkSession, AQE_CACHED_PLANS_KEY, *state_conf_keys):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Like `for_each_batch`, but deduplicate across batches, keeping the first row by `order_by` for each new key.

    The state is a row count per key, and a key is new if this batch accounts for the whole count. Unlike Spark's
    streaming deduplication, counting uses partial aggregation, so a hot key shuffles only one row per task.
    """
    if not keys:
        return for_each_batch(stream_df, handler, checkpoint, every)
    # A key seen only once must be new, so only the counts of duplicate keys are compared with the incoming rows.
    key_counts_df = (
        stream_df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    incoming_df = stream_df.select(
        *keys, lit(-1).alias("_rows"), struct("*").alias("_row")
    )

    def process_new_keys(batch: Batch) -> None:
        first_row = min_by("_row", f"_row.{order_by}").alias("_row")
        grouped_df = batch.rows.groupBy(*keys).agg(
            F.sum("_rows").alias("_earlier"), first_row
        )
        deduplicated_df = materialize(
            grouped_df.filter("_earlier <= 0").select("_row.*")
        )
        with _restore_adaptive_execution(
            deduplicated_df.sparkSession, stream_df.sparkSession
        ):
            handler(replace(batch, rows=deduplicated_df))

    combined_df = key_counts_df.unionByName(incoming_df, allowMissingColumns=True)
    return for_each_batch(
        combined_df, process_new_keys, checkpoint, every, mode="update"
    )


@contextmanager
def _restore_adaptive_execution(
    copy: SparkSession, original: SparkSession
) -> Iterator[None]:
    """Temporarily restore the original AQE setting in a stream's cloned session, for stateless operations only.

    Spark disables AQE for stateful streams. Rebalance hints are then ignored, and every task writes to every partition.
    """
    previous_setting = copy.conf.get(AQE_ENABLED_KEY)
    copy.conf.set(AQE_ENABLED_KEY, original.conf.get(AQE_ENABLED_KEY))
    try:
        yield
    finally:
        copy.conf.set(AQE_ENABLED_KEY, previous_setting)
