"""Compare skew-handling operators with brute-force results on data dominated by a single group."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tillroll.operators import joins, pairs
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_dimensions
from tillroll.operators.ordered import Slices, as_of_join, with_window_columns
from tillroll.storage.scratch import materialize


def max_partition_fraction(df):
    sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def wide_shuffles(settings):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        yield


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS key"
    return spark.range(0, 30_000, numPartitions=20).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, facts, no_broadcast, wide_shuffles, how
):
    dim_df = spark.range(800).selectExpr("nullif(id, 1) AS key", "-id AS value")
    salted_df = join_dimensions(facts, {"key": dim_df}, how, rows_per_salt=500)
    assert_rows_equal(salted_df, collect_rows(facts.join(dim_df, "key", how)))
    assert (
        max_partition_fraction(salted_df)
        < 0.15
        < 0.33
        < max_partition_fraction(facts.join(dim_df, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_detects_hot_keys_for_all_dimensions_in_one_pass(
    spark, facts, no_broadcast, wide_shuffles, how
):
    df = facts.withColumn(
        "code",
        expr("CASE id % 5 WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id % 700) END"),
    )
    duplicated_df = materialize(df.union(df))
    keys_df = spark.range(800).selectExpr("nullif(id, 1) AS key", "-id AS value")
    codes_df = spark.range(600).selectExpr(
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id) END code", "id place"
    )
    joined_df = join_dimensions(
        duplicated_df, {"key": keys_df, "code": codes_df}, how, rows_per_salt=500
    )
    assert (
        get_executed_plan(joined_df).count("FileScan") == 2
        and get_executed_plan(joined_df).count("TakeOrdered") == 1
    )
    assert_rows_equal(
        joined_df,
        collect_rows(
            duplicated_df.join(keys_df, "key", how).join(codes_df, "code", how)
        ),
    )


@pytest.mark.parametrize("order", [("key", "other"), ("other", "key")])
def test_salts_hot_key_of_each_dimension(spark, no_broadcast, wide_shuffles, order):
    df = spark.range(0, 30_000, numPartitions=20)
    facts_df = df.selectExpr(
        "IF(id % 3 = 0, 7, id % 800) AS key", "IF(id % 3 = 1, 9, id % 700) AS other"
    )
    dimensions = {key: spark.range(800).toDF(key) for key in order}
    assert (
        max_partition_fraction(join_dimensions(facts_df, dimensions, rows_per_salt=500))
        < 0.15
    )


def test_salting_uses_precomputed_counts_and_tolerates_hash_collisions(
    spark, facts, no_broadcast, wide_shuffles, monkeypatch
):
    dim_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    counts_df = facts.groupBy("key").agg(count("*").alias("_rows"))
    assert (
        max_partition_fraction(
            join_dimensions(facts, {"key": dim_df}, "left", 500, counts_df)
        )
        < 0.15
    )
    monkeypatch.setattr(joins, "_tag", lambda key: F.hash(key) % 1)
    for key_counts in (counts_df, None):
        salted_df = join_dimensions(facts, {"key": dim_df}, "left", 500, key_counts)
        assert_rows_equal(salted_df, collect_rows(facts.join(dim_df, "key", "left")))


def test_small_dimension_is_broadcast_without_shuffle(spark, facts):
    plan = get_executed_plan(
        join_dimensions(facts, {"key": spark.range(800).toDF("key")})
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_small_dimension_aggregated_from_large_input_avoids_fact_shuffle(
    spark, facts, settings
):
    records_df = spark.range(200_000).selectExpr("id % 800 AS key", "id AS value")
    dim_df = records_df.groupBy("key").agg(F.min("value").alias("value"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = join_dimensions(facts, {"key": dim_df}, "left")
        assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(facts.join(dim_df, "key", "left")))


def test_left_join_order_avoids_shuffling_wide_or_broadcast_columns(spark, settings):
    facts_df = spark.range(20_000).selectExpr(
        "id", "id % 7 AS few", "nullif(id, 5) AS wide", "id % 9000 AS narrow"
    )
    dimensions = {
        "few": spark.range(5).selectExpr("id AS few", "-id AS sign"),
        "wide": materialize(
            spark.range(2000).selectExpr(
                "id AS wide", "sha2(string(id), 512) AS digest"
            )
        ),
        "narrow": materialize(
            spark.range(100, 100_000).selectExpr("id AS narrow", "id % 2 AS parity")
        ),
    }
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = join_dimensions(facts_df, dimensions, "left")
        reverse_join_order = re.findall(
            r"Join \[(?:_salt#\d+L, )?(few|wide|narrow)#", get_executed_plan(joined_df)
        )
    assert reverse_join_order == ["few", "wide", "narrow"]
    for key, dim_df in dimensions.items():
        facts_df = facts_df.join(dim_df, key, "left")
    assert joined_df.columns == facts_df.columns
    assert_rows_equal(joined_df, collect_rows(facts_df))


@pytest.mark.parametrize("key", ["key", None])
def test_window_columns_match_brute_force(spark, key):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", None, str(n % 40)]),
            n,
            n % 7 - 3,
            n if rng.random() < 0.02 else None,
        )
        for n in range(3000)
    ]
    groups, expected = defaultdict(list), []
    for row in data:
        groups[key and row[0]].append(row)
    for group in groups.values():
        marks, total = [row[3] for row in group if row[3] is not None], 0
        for row in group:
            total += row[2]
            prev_mark = max((mark for mark in marks if mark < row[1]), default=None)
            expected.append(
                (
                    *row,
                    total,
                    prev_mark,
                    min((mark for mark in marks if mark > row[1]), default=None),
                )
            )
    df = spark.createDataFrame(
        data, "key string, at int, amount int, mark int"
    ).repartition(5)
    slices = Slices.of(df, key, ["at"])
    assert_rows_equal(
        with_window_columns(
            df, slices, {"total": "amount"}, {"before": "mark"}, {"after": "mark"}
        ),
        expected,
    )


def test_window_columns_distribute_hot_key_across_partitions(facts, wide_shuffles):
    assert (
        max_partition_fraction(
            with_window_columns(
                facts, Slices.of(facts, "key", ["id"]), sums={"total": "id"}
            )
        )
        < 0.15
    )


def test_as_of_join_finds_preceding_and_following_rows(spark):
    schema = "key string, at int, n int"
    left_rows = [
        ("a", 1, 1),
        ("a", 5, 2),
        ("a", 5, 2),
        ("a", 99, 3),
        ("b", 5, 4),
        (None, 5, 5),
    ]
    left_df = spark.createDataFrame(left_rows, schema)
    right_df = spark.createDataFrame(
        [("a", 5, 11), ("a", 5, 10), ("a", 2, 12), ("a", 9, 13), (None, 1, 14)], schema
    )
    assert_rows_equal(
        as_of_join(left_df, right_df, "key", "at", "n").selectExpr(
            "n", "earlier.n AS earlier", "later.n AS later"
        ),
        [(1, None, 12), (2, 10, 13), (3, 13, None), (4, None, None), (5, None, None)],
    )


@pytest.mark.parametrize("finishing_edges", [0, 1000])
def test_connected_components_on_chain_star_and_ring_graphs(spark, finishing_edges):
    chain = list(range(60))
    star = list(range(100, 400))
    ring = [500, 501, 502]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (1, 0),
    ]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), finishing_edges
    )
    for node, component in collect_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, star, ring]


@pytest.mark.parametrize(("min_baskets", "block"), [(1, 4), (3, 4), (4, 12)])
def test_frequent_pairs_match_brute_force(spark, min_baskets, block):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 20, 13, 12, 9, *[1, 2, 3, 4, 5] * 12]
    ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    basket_items_df = spark.createDataFrame(basket_items, "basket int, item int")
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    assert_rows_equal(
        pairs.find_frequent_pairs(basket_items_df, min_baskets, block), expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_two_huge_baskets(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = spark.createDataFrame(
        [(5, 10), (5, 99_999), (5, -1)], "basket long, item long"
    )
    assert collect_rows(
        pairs.find_frequent_pairs(large_baskets_df.union(small_basket_df), 3)
    ) == [(10, 99_999, 3)]
