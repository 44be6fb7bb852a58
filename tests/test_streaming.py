"""Test that streaming queries match the reference SQL results, including after a crash and restart."""

import gzip
import json
import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_queries_match_sql import EXPECTED_SQL
from tillroll.operators.rules import load_rules
from tillroll.queries import streams
from tillroll.sources.spec import load_sources
from tillroll.storage.buckets import Buckets
from tillroll.storage.table import MAX_FOLDERS, Table
from tillroll.streaming import orders
from tillroll.streaming.batches import for_each_batch, for_each_deduplicated_batch
from tillroll.streaming.customers import (
    BufferedOrderCustomerJoin,
    upsert_latest_customers,
)
from tillroll.streaming.landing import load_files
from tillroll.streaming.replay import replay

START = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_cleanse_orders, "cleansed_orders"),
        (streams.stream_enrich_lines, "enriched_lines"),
        (streams.stream_sales_snapshot, "sales_snapshot"),
        (streams.stream_upsert_customers, "silver_customers"),
        (streams.stream_orders_await_customers, "settled_orders"),
        (streams.stream_orders_await_customers, "waiting_orders"),
        (streams.stream_feed_health, "feed_health"),
    ],
)
def test_batch_is_applied_exactly_once_after_crash_before_checkpoint_commit(
    spark, odd_dir, monkeypatch, query, table
):
    original_publish, crashes = Table._publish, []

    def publish_then_crash(self, previous_version, *args):
        original_publish(self, previous_version, *args)
        if self.name.endswith(table) and previous_version.number == 1:
            raise OSError("power cut")

    def replay_with_restarts(start_query, *feeds, order_by):
        def start_with_retry(*sources):
            streaming_query = start_query(*sources)
            try:
                streaming_query.awaitTermination()
            except StreamingQueryException as error:
                crashes.append("power cut" in str(error))
                return start_query(*sources)
            return streaming_query

        replay(start_with_retry, *feeds, order_by=order_by, deliveries=4)

    monkeypatch.setattr(Table, "_publish", publish_then_crash)
    monkeypatch.setattr(streams, "replay", replay_with_restarts)
    assert_matches_sql(query(spark, odd_dir), EXPECTED_SQL[query], odd_dir)
    assert crashes == [True]


def test_orders_are_buffered_for_lagging_feed_and_timestamp_ties_across_batches(
    spark, warehouse, tmp_path
):
    schema = "row_no long, customer_id string, landed_at timestamp, country string"
    buffered_join = BufferedOrderCustomerJoin(warehouse)

    def run_batch(order_rows, customer_rows):
        for feed, rows in (("orders", order_rows), ("customers", customer_rows)):
            data = [
                (row_no, key, START + timedelta(days=day), f"country {row_no}")
                for row_no, key, day in rows
            ]
            spark.createDataFrame(data, schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / feed))
        sources = (
            spark.readStream.schema(schema).parquet(str(tmp_path / feed))
            for feed in ("orders", "customers")
        )
        buffered_join.start(*sources).awaitTermination()
        return sorted(row.row_no for row in buffered_join.settled.read().collect())

    assert (
        run_batch(
            [(1, "A", 0), (2, "B", 0), (3, "C", 0), (4, "A", 100)], [(19, "A", 0)]
        )
        == []
    )
    assert run_batch([(4, "A", 100)], [(11, "A", 0), (12, "other", 30)]) == [1]
    assert run_batch([(5, None, 400)], [(13, "B", 30), (14, "C", 30.001)]) == [
        1,
        2,
        3,
        4,
    ]
    buffered_join.close()
    buffered_join.close()
    assert_rows_equal(
        buffered_join.settled.read(),
        [
            (1, "A", "known", 11, "country 11"),
            (2, "B", "waited", 13, "country 13"),
            (3, "C", "expired", None, None),
            (4, "A", "known", 11, "country 11"),
            (5, None, "expired", None, None),
        ],
    )


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    (source,) = load_sources(spark, ["orders"], landing=str(tmp_path))
    (tmp_path / "orders").mkdir()
    bronze = warehouse.bronze(source)
    streaming_query = load_files(
        source, bronze, warehouse.checkpoint("files"), every="100 milliseconds"
    )
    try:
        for file_id in (1, 2):
            (tmp_path / "draft").write_text(f'{{"Order ID": "O{file_id}"}}')
            (tmp_path / "draft").rename(tmp_path / "orders" / f"{file_id}.json")
            streaming_query.processAllAvailable()
            assert spark.table(bronze.name).count() == file_id
    finally:
        streaming_query.stop()


def test_loads_large_files_and_files_with_old_timestamps(spark, warehouse, tmp_path):
    (source,) = load_sources(spark, ["orders"], landing=str(tmp_path))
    (tmp_path / "orders").mkdir()
    bronze = warehouse.bronze(source)
    for file_id, record_count, mtime in [(1, 1, 1_700_000_000), (2, 50, 1_000_000_000)]:
        path = tmp_path / "orders" / f"{file_id} tills.json"
        path.write_text(json.dumps([{"Row ID": n} for n in range(record_count)]))
        os.utime(path, (mtime, mtime))
        load_files(
            source, bronze, warehouse.checkpoint("files"), whole_file_bytes=100
        ).awaitTermination()
    expected = [(1, 1, 0), *((2, n + 1, n) for n in range(50))]
    assert_rows_equal(
        bronze.read().select("_file_id", "_record_no", "Row_ID"), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 2**40])
def test_loads_compressed_files_above_and_below_split_threshold(
    spark, warehouse, tmp_path, whole_file_bytes
):
    (source,) = load_sources(spark, ["orders"], landing=str(tmp_path))
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "1.json.gz").write_bytes(
        gzip.compress(b'[{"Row ID": 7}, {"Row ID": 8}]')
    )
    bronze = warehouse.bronze(source)
    load_files(
        source, bronze, warehouse.checkpoint("files"), whole_file_bytes=whole_file_bytes
    ).awaitTermination()
    assert_rows_equal(bronze.read().select("_record_no", "Row_ID"), [(1, 7), (2, 8)])


def create_feed_df(spark, start, stop):
    """Create a DataFrame usable as both an order feed and a customer feed, with one customer per order."""
    return spark.range(start, stop, numPartitions=1).selectExpr(
        *(
            "id AS row_no",
            "md5(string(id)) AS order_id",
            "'1/1/2024' AS order_date",
            "string(id) AS customer_id",
        ),
        *(
            "'P' AS product_id",
            "1D AS profit",
            "'Bo' AS customer_name",
            "'Keth' AS country",
        ),
        "timestamp_seconds(id) AS landed_at",
    )


def run_micro_batches(spark, input_dir, start_query, table, batches):
    """Stream one large batch followed by single-row batches, and return the table's folders after each batch."""
    input_dir.mkdir()
    df, history = create_feed_df(spark, 0, 5000), []
    streaming_query = start_query(
        spark.readStream.schema(df.schema).parquet(str(input_dir))
    )
    try:
        for row_no in range(5000, 5001 + batches):
            df.write.mode("append").parquet(str(input_dir))
            streaming_query.processAllAvailable()
            history.append(set(table.version().folders))
            df = create_feed_df(spark, row_no, row_no + 1)
    finally:
        streaming_query.stop()
    return history


def test_compaction_limits_folder_count_without_reading_large_folders(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.table("orders", "orders")
    load = Table._load
    scanned = set()
    monkeypatch.setattr(
        Table,
        "_load",
        lambda self, paths, schema: scanned.update(paths) or load(self, paths, schema),
    )

    def start_query(stream):
        return orders.append_cleansed(
            stream,
            load_rules(spark),
            table,
            warehouse.checkpoint("it"),
            "50 milliseconds",
        )

    history = run_micro_batches(
        spark, tmp_path / "inbox", start_query, table, batches=20
    )
    assert (
        max(map(len, history)) < MAX_FOLDERS
        and history[0] < history[-1]
        and scanned.isdisjoint(history[0])
    )
    assert spark.table(table.name).count() == 5020


@pytest.mark.parametrize("job", ["snapshot", "dimension"])
def test_single_row_batch_rewrites_one_bucket(spark, warehouse, tmp_path, job):
    buckets = Buckets.of(
        warehouse.table(job, job),
        "customer_id",
        6,
        "order_year" if job == "snapshot" else None,
    )
    customers_df = create_feed_df(spark, 0, 6000).select(
        "customer_name", "customer_id", "country"
    )
    products_df = spark.sql(
        "SELECT 'P' AS product_id, 'Yard' AS category, 'Pots' AS sub_category"
    )
    args = load_rules(spark), buckets, warehouse.checkpoint(job), "50 milliseconds"

    def start_query(stream):
        if job == "snapshot":
            return orders.maintain_snapshot(stream, customers_df, products_df, *args)
        return upsert_latest_customers(stream, *args)

    history = run_micro_batches(
        spark, tmp_path / "inbox", start_query, buckets.table, batches=3
    )
    assert all(
        len(after) == 6 and len(after - before) == 1
        for before, after in zip(history, history[1:])
    )
    assert buckets.table.read().count() == 5003


def test_batch_writes_one_file_per_bucket_not_per_task(spark, warehouse):
    buckets = Buckets.of(warehouse.snapshot, "customer_id", 6, "order_year")
    df = create_feed_df(spark, 0, 2000)
    customers_df = df.select("customer_name", "customer_id", "country")
    products_df = spark.sql(
        "SELECT 'P' AS product_id, 'Yard' AS category, 'Pots' AS sub_category"
    )
    args = load_rules(spark), buckets, warehouse.checkpoint("snapshot")
    replay(
        lambda stream: orders.maintain_snapshot(
            stream, customers_df, products_df, *args
        ),
        df,
        order_by="row_no",
    )
    result_df = buckets.table.read()
    assert len(result_df.inputFiles()) == 6
    assert_rows_equal(
        result_df.select("customer_id", col("total_profit").cast("int")),
        [(str(n), 1) for n in range(2000)],
    )


def test_stopped_stream_leaves_state_snapshot_and_no_changelog(spark, tmp_path):
    df = spark.range(90).selectExpr("id AS row_no", "id % 40 AS key")
    emitted = []

    def collect_batch(batch):
        emitted.extend(batch.rows.collect())

    replay(
        lambda stream: for_each_deduplicated_batch(
            stream, ["key"], "row_no", collect_batch, str(tmp_path), None
        ),
        df,
        order_by="row_no",
    )
    assert_rows_equal(emitted, [(n, n) for n in range(40)])
    assert list(tmp_path.glob("state/**/3.zip")) and not list(
        tmp_path.glob("state/**/*.changelog")
    )


def test_count_rows_are_emitted_only_for_duplicate_keys(spark, tmp_path, monkeypatch):
    df = spark.range(100).selectExpr("id AS row_no", "id % 97 AS key")
    batch_sizes = []

    def record_batch_sizes(stream, handler, *args, mode):
        return for_each_batch(
            stream, lambda batch: batch_sizes.append(batch.rows.count()), *args, mode
        )

    def start_query(stream):
        return for_each_deduplicated_batch(
            stream, ["key"], "row_no", lambda batch: None, str(tmp_path), None
        )

    monkeypatch.setattr("tillroll.streaming.batches.for_each_batch", record_batch_sizes)
    replay(start_query, df, order_by="row_no", deliveries=1)
    assert batch_sizes == [100 + 3]


def test_deduplicates_null_keys_empty_keys_and_identical_rows_within_and_across_batches(
    spark, tmp_path
):
    schema = "row_no long, key string"
    input_dir = str(tmp_path / "inbox")
    emitted = []

    def collect_batch(batch):
        emitted.extend(batch.rows.collect())

    first_batch = [(1, "once"), (2, None), (4, ""), (3, ""), (5, "resent")]
    second_batch = [
        (5, "resent"),
        (6, None),
        (7, None),
        (8, ""),
        (9, "twice"),
        (9, "twice"),
        (10, "late"),
    ]
    for rows in (first_batch, second_batch):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(schema).parquet(input_dir)
        for_each_deduplicated_batch(
            stream, ["key"], "row_no", collect_batch, str(tmp_path / "progress"), None
        ).awaitTermination()
    assert_rows_equal(
        emitted,
        [(1, "once"), (2, None), (3, ""), (5, "resent"), (9, "twice"), (10, "late")],
    )


def test_large_batch_is_read_by_multiple_tasks(spark, tmp_path):
    task_counts = []

    def count_tasks(batch):
        task_counts.append(batch.rows.select(spark_partition_id()).distinct().count())

    df = spark.range(800_000, numPartitions=1)
    replay(
        lambda stream: for_each_batch(stream, count_tasks, str(tmp_path), None),
        df,
        order_by="id",
        deliveries=1,
    )
    assert min(task_counts) >= min(2, spark.sparkContext.defaultParallelism)
