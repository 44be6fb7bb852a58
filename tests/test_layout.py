from collections import Counter, defaultdict
from itertools import combinations, pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_matches_sql, collect_rows
from tillroll.operators import layout
from tillroll.operators.layout import cluster_rows
from tillroll.queries import maintenance
from tillroll.queries.silver_sql import ENRICHED_ORDERS
from tillroll.storage.table import Table


def get_file_ranges(df, column):
    values_by_file = defaultdict(list)
    for data_file, value in collect_rows(df.select("data_file", column).dropna()):
        values_by_file[data_file].append(value)
    return sorted((min(values), max(values)) for values in values_by_file.values())


def disjoint_fraction(ranges):
    pairs = list(combinations(ranges, 2))
    return sum(lower[1] < upper[0] for lower, upper in pairs) / len(pairs)


def test_compaction_preserves_rows_and_writes_disjoint_file_ranges(spark, data_dir):
    result = maintenance.compact_and_cluster(spark, data_dir)
    expected_sql = (
        "SELECT row_no, order_id, customer_id, product_id, profit FROM raw_orders"
    )
    assert_matches_sql(result.drop("data_file"), expected_sql, data_dir)
    ranges = get_file_ranges(result, "customer_id")
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(ranges))
    assert result.isEmpty() or 4 <= len(ranges) <= 16


def test_z_order_preserves_rows_and_clusters_both_columns(spark, data_dir):
    result = maintenance.zorder_within_years(spark, data_dir)
    expected_sql = f"SELECT order_id, customer_id, category, order_year, profit FROM ({ENRICHED_ORDERS})"
    assert_matches_sql(result.drop("data_file"), expected_sql, data_dir)
    file_years = collect_rows(result.select("data_file", "order_year"))
    assert len(set(file_years)) == len(dict(file_years))
    for year, _ in Counter(year for _, year in file_years).most_common(1):
        largest_partition = result.filter(col("order_year").eqNullSafe(year))
        assert largest_partition.select("data_file").distinct().count() >= 16
        assert disjoint_fraction(get_file_ranges(largest_partition, "customer_id")) > 0
        assert disjoint_fraction(get_file_ranges(largest_partition, "category")) > 0


def test_z_order_weights_columns_equally_regardless_of_distribution(spark):
    cells = spark.range(256 * 256)
    grid = cells.selectExpr(
        "format_string('c%03d', id % 256) AS text", "pow(1.1, id DIV 256) AS steep"
    )
    clustered_df = cluster_rows(grid, ["text", "steep"], rows_per_file=1024).withColumn(
        "data_file", spark_partition_id()
    )
    text_fraction, skewed_fraction = (
        disjoint_fraction(get_file_ranges(clustered_df, column))
        for column in ("text", "steep")
    )
    assert (
        min(text_fraction, skewed_fraction) > 0.5
        and abs(text_fraction - skewed_fraction) < 0.2
    )


def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, 4000, id) AS key"
    )
    partition_counts = (
        cluster_rows(df, ["key"], rows_per_file=500)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in collect_rows(partition_counts)) < 1000


def test_wide_rows_get_enough_partitions_to_bound_sort_size(spark):
    row_bytes = 100_000
    df = spark.range(10_000, numPartitions=8).selectExpr(
        "id AS key", f"repeat(string(id % 10), {row_bytes}) AS note"
    )
    partition_counts = cluster_rows(df, ["key"]).groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_counts)) * row_bytes < 400e6


def test_compaction_reduces_file_count_when_sort_memory_limits_file_size(
    spark, tmp_path, monkeypatch
):
    orders = spark.range(4000, numPartitions=1).selectExpr(
        "id AS row_no", "repeat(md5(string(id)), 30) AS customer_id"
    )
    orders.write.parquet(str(tmp_path / "raw_orders.parquet"))
    original_optimize = Table.optimize
    files_before = []
    monkeypatch.setattr(
        Table,
        "optimize",
        lambda table: files_before.extend(table.read().inputFiles())
        or original_optimize(table),
    )
    monkeypatch.setattr(layout, "SORT_BYTES", 120_000)
    result = maintenance.compact_and_cluster(spark, str(tmp_path))
    ranges = get_file_ranges(result, "customer_id")
    assert result.count() == 4000 and 32 <= len(ranges) < len(files_before)
    assert all(lower[1] < upper[0] for lower, upper in pairwise(ranges))


def test_optimize_compacts_into_sorted_files_under_same_table_name(spark, warehouse):
    table = warehouse.table(
        "t", "t", partition_by="year", cluster_by=("key",), rows_per_file=500
    )
    unclustered_df = spark.range(0, 2000, numPartitions=20).selectExpr(
        "hash(id) AS key", "int(id % 2) AS year"
    )
    table.unclustered().overwrite(unclustered_df)
    original_df = table.read()
    table.optimize()
    optimized_files = table.read().inputFiles()
    assert len(optimized_files) <= 6 and len(original_df.inputFiles()) == 40
    assert sorted(collect_rows(spark.table(table.name))) == sorted(
        collect_rows(original_df)
    )
    for path in optimized_files:
        keys = pq.ParquetFile(urlparse(path).path).read()["key"].to_pylist()
        assert keys == sorted(keys)
