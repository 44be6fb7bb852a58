"""Test the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter

from tests.support import connect_duckdb, get_executed_plan, collect_rows
from tillroll.plans.gold import backfill_year, sales_snapshot
from tillroll.plans.silver import DIMENSIONS
from tillroll.plans.warehouse import ID_COLUMNS
from tillroll.queries import cleansing, quality, sales
from tillroll.queries.data import DataFolder
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table


def test_cleansing_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir
):
    plan = get_executed_plan(cleansing.cleanse_orders(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(order_id), Not(EqualTo(order_id,))]" in plan
    assert "ship_date" not in plan and "Python" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )


def test_snapshot_shuffles_orders_only_to_deduplicate_and_aggregate(spark, sample_dir):
    plan = get_executed_plan(sales_snapshot(DataFolder(spark, sample_dir).enriched()))
    assert plan.count("BroadcastHashJoin") == 2
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == ["category", "customer_id", "order_id", "product_id"]


def test_large_dimensions_are_joined_on_salted_keys(spark, sample_dir, no_broadcast):
    plan = get_executed_plan(DataFolder(spark, sample_dir).enriched())
    assert sorted(re.findall(r"SortMergeJoin \[_salt#\d+L, (\w+)#", plan)) == [
        "customer_id",
        "product_id",
    ]
    assert (
        "raw_orders" not in plan and "hashpartitioning(order_id" not in plan
    ), "the orders are deduplicated once"


def test_backfill_applies_year_filter_in_file_scan(
    spark, sample_dir, warehouse, no_broadcast, monkeypatch
):
    data, plans = DataFolder(spark, sample_dir), []
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df, replacing: plans.append(get_executed_plan(df)),
    )
    backfill_year(
        warehouse.snapshot,
        materialize(data.cleansed("orders")),
        *map(data.stored, DIMENSIONS),
        2023,
    )
    scans = [
        line
        for line in plans[0].splitlines()
        if "FileScan" in line and "stored_" not in line
    ]
    assert scans and all("year(order_date" in scan for scan in scans)


def test_top_customers_are_limited_before_the_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(sales.top_customers(spark, sample_dir)),
    )


def test_preview_returns_up_to_five_rows_per_table(spark, data_dir):
    preview_rows = collect_rows(quality.preview_tables(spark, data_dir))
    for feed, id_column in ID_COLUMNS.items():
        source_counts = Counter(
            connect_duckdb(data_dir)
            .sql(f"SELECT '{feed}', row_no, {id_column} FROM raw_{feed}")
            .fetchall()
        )
        preview_counts = Counter(row for row in preview_rows if row[0] == feed)
        assert preview_counts <= source_counts and preview_counts.total() == min(
            5, source_counts.total()
        )
