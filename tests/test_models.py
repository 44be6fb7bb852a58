"""Evaluate the ML models on held-out data or against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    get_sample_dir,
)
from tillroll.models.categories import predict_sub_categories
from tillroll.models.forecast import forecast_next_year
from tillroll.models.margins import score_loss_risk
from tillroll.models.recommend import BEST_SELLER_WEIGHT, SHRINKAGE, recommend
from tillroll.models.segments import assign_segments
from tillroll.operators.profile import stack_tables
from tillroll.queries import models
from tillroll.queries.data import DataFolder
from tillroll.queries.data_sql import WITH_FEEDS

CUSTOMER_FEATURES_SCHEMA = (
    "customer_id string, line_count long, spend double, mean_discount double"
)
BEFORE_CUTOFF_SQL = "landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def find_min_inertia(points, num_restarts=60):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    result = models.segment_customers(spark, data_dir)
    features_sql = f"""{WITH_FEEDS}
        SELECT customer_id, count(*) AS line_count, fsum(coalesce(price, 0)) AS spend,
               avg(coalesce(discount, 0)) AS mean_discount
        FROM current_lines WHERE customer_id <> '' GROUP BY ALL"""
    assert_matches_sql(result.drop("segment_no"), features_sql, data_dir)
    if not result.isEmpty():
        _, line_counts, spend, discount, labels = map(
            np.array, zip(*collect_rows(result))
        )
        features = np.column_stack(
            [np.log1p(line_counts), np.log1p(spend.clip(0)), discount]
        )
        scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(5))
        assert compute_inertia(scaled_features, labels) <= 1.2 * find_min_inertia(
            scaled_features
        )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, kinds):
    features = [(f"same {n}", 1, 1.0, 0.1) for n in range(500)]
    features += [(f"rare {n}", 1, 1 + 0.1**n, 0.1) for n in range(1, kinds)]
    assignments = set(
        collect_rows(
            assign_segments(
                spark.createDataFrame(features, CUSTOMER_FEATURES_SCHEMA)
            ).select("spend", "segment_no")
        )
    )
    assert len(assignments) == len({label for _, label in assignments}) == kinds


def test_every_held_out_line_gets_a_loss_probability(spark, data_dir):
    result = models.predict_loss_lines(spark, data_dir)
    held_out_sql = f"{WITH_FEEDS} SELECT row_id, profit < 0 AS is_loss FROM current_lines WHERE NOT {BEFORE_CUTOFF_SQL}"
    assert_matches_sql(result.drop("loss_probability"), held_out_sql, data_dir)
    assert all(0 <= probability <= 1 for _, _, probability in collect_rows(result))


def test_loss_model_halves_brier_score_of_base_rate(spark, sample_dir):
    base_rate_sql = f"{WITH_FEEDS} SELECT avg((profit < 0)::INT) FROM current_lines WHERE {BEFORE_CUTOFF_SQL}"
    ((base_rate,),) = connect_duckdb(sample_dir).sql(base_rate_sql).fetchall()
    _, labels, probabilities = map(
        np.array,
        zip(*collect_rows(models.predict_loss_lines(spark, sample_dir).dropna())),
    )
    assert ((probabilities - labels) ** 2).mean() <= 0.5 * (
        (base_rate - labels) ** 2
    ).mean()


def test_loss_scores_have_no_target_leakage(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    cutoff = models.TRAINING_CUTOFF
    orders = data.raw("orders")
    products = data.raw("products")
    perturbed_orders = orders.withColumn(
        "profit", when(col("landed_at") < cutoff, col("profit")).otherwise(-1.0)
    )
    original_scores, perturbed_scores = (
        score_loss_risk(df, products, cutoff).drop("is_loss")
        for df in (orders, perturbed_orders)
    )
    assert_rows_equal(original_scores, collect_rows(perturbed_scores))


def test_every_product_gets_a_sub_category_from_training_labels(spark, data_dir):
    result = models.fill_missing_categories(spark, data_dir)
    split_sql = f"""{WITH_FEEDS}
        SELECT product_id,
               CASE WHEN coalesce(sub_category, '') = '' THEN 'missing'
                    WHEN row_no % 5 = 0 THEN 'test' ELSE 'train' END AS role,
               sub_category
        FROM kept_products"""
    assert_matches_sql(result.drop("predicted_sub_category"), split_sql, data_dir)
    rows = collect_rows(result)
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}
    products = connect_duckdb(data_dir).sql(
        f"{WITH_FEEDS} SELECT product_id, coalesce(product_name, '') FROM kept_products"
    )
    names_by_id = dict(products.fetchall())
    name_prediction_pairs = {(names_by_id[row[0]].casefold(), row[3]) for row in rows}
    assert len(name_prediction_pairs) == len(dict(name_prediction_pairs))


@pytest.mark.parametrize(("first_row_no", "predicted"), [(1, "Pens"), (5, None)])
def test_classifier_handles_single_row_or_empty_training_set(
    spark, first_row_no, predicted
):
    rows = [(first_row_no, "A", "Pens", None), (7, "B", None, "Clay Pot")]
    products = spark.createDataFrame(
        rows, "row_no long, product_id string, sub_category string, product_name string"
    )
    assert [row[3] for row in collect_rows(predict_sub_categories(products))] == [
        predicted
    ] * 2


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_classifier_meets_accuracy_threshold_on_held_out_products(
    spark, scale, accuracy
):
    result = models.fill_missing_categories(spark, get_sample_dir(scale))
    is_correct = [
        actual == predicted
        for _, role, actual, predicted in collect_rows(result)
        if role == "test"
    ]
    assert np.mean(is_correct) >= accuracy


def test_classifier_uses_every_token_in_large_vocabulary(spark):
    vocab_size = 70_000
    products = spark.range(2 * vocab_size).selectExpr(
        f"id * 5 + int(id < {vocab_size}) AS row_no",
        "string(id) AS product_id",
        f"string(id % {vocab_size} % 7) AS sub_category",
        f"translate(string(id % {vocab_size}), '0123456789', 'abcdefghij') AS product_name",
    )
    correct_predictions = predict_sub_categories(products).filter(
        "role = 'test' AND predicted_sub_category = sub_category"
    )
    assert correct_predictions.count() == vocab_size


def test_forecast_matches_numpy_least_squares_fit(spark):
    months = np.arange(24_255, 24_255 + 31)
    profits = np.random.default_rng(1).normal(100, 30, len(months))

    def build_design_matrix(month_indices):
        return np.column_stack(
            [month_indices - months[0], np.eye(12)[month_indices % 12]]
        )

    expected = (
        build_design_matrix(months[-12:] + 12)
        @ np.linalg.lstsq(build_design_matrix(months), profits)[0]
    )
    rows = [
        (None, month, profit)
        for month, profit in zip(months.tolist(), profits.tolist())
    ]
    monthly_df = spark.createDataFrame(
        rows, "category string, month int, total_profit double"
    )
    assert [
        row[2] for row in sorted(collect_rows(forecast_next_year(monthly_df)))
    ] == pytest.approx(expected)
    assert forecast_next_year(
        monthly_df.filter(col("month") < int(months[23]))
    ).isEmpty()


def count_orders_by_customer_product(connection, condition="true"):
    """Return the sorted catalogue product IDs and each customer's order count per catalogue product."""
    products = connection.sql(
        "SELECT product_id FROM raw_products WHERE product_id <> ''"
    )
    catalogue = {product for (product,) in products.fetchall()}
    purchases_sql = f"""
        SELECT DISTINCT customer_id, product_id, order_id FROM raw_orders WHERE customer_id <> '' AND {condition}"""
    purchases = defaultdict(Counter)
    for customer, product, _ in connection.sql(purchases_sql).fetchall():
        purchases[customer].update({product} & catalogue)
    return sorted(catalogue), purchases


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    catalogue, purchases = count_orders_by_customer_product(connect_duckdb(data_dir))
    buyer_counts = Counter(
        product for order_counts in purchases.values() for product in order_counts
    )
    repeat_buyer_counts = Counter(
        product
        for order_counts in purchases.values()
        for product in order_counts
        if order_counts[product] > 1
    )
    anchor_products = {}
    co_purchase_counts = defaultdict(Counter)
    for customer, order_counts in purchases.items():
        affinities = [
            (
                n * repeat_buyer_counts[product] / (buyer_counts[product] + SHRINKAGE),
                product,
            )
            for product, n in order_counts.items()
        ]
        if any(repeat_buyer_counts[product] for product in order_counts):
            anchor_products[customer] = max(affinities)[1]
            co_purchase_counts[anchor_products[customer]].update(order_counts.keys())
    customers_per_anchor = Counter(anchor_products.values())
    expected = []
    for customer, order_counts in purchases.items():
        anchor = anchor_products.get(customer)
        scores = {
            product: co_purchase_counts[anchor][product]
            / (customers_per_anchor[anchor] + SHRINKAGE)
            + buyer_counts[product] / len(purchases) * BEST_SELLER_WEIGHT
            for product in catalogue
            if product not in order_counts
        }
        for rank, product in enumerate(
            sorted(scores, key=scores.get, reverse=True)[:10], 1
        ):
            expected.append(
                (
                    customer,
                    rank,
                    product,
                    anchor if co_purchase_counts[anchor][product] else None,
                    scores[product],
                )
            )
    assert_rows_equal(models.recommend_products(spark, data_dir), expected)


def test_recommends_remaining_products_when_customer_bought_most_of_catalogue(spark):
    unpurchased_ids = [0, 255, 256, 257, 700, 999]
    products = spark.range(1000).selectExpr(
        "id", "format_string('%03d', id) AS product_id"
    )
    lines = [
        products.filter(~col("id").isin(unpurchased_ids)),
        products.filter(col("id").isin(unpurchased_ids)),
    ]
    orders = stack_tables(
        dict(zip(["counter", "other"], lines)), "customer_id"
    ).withColumn("order_id", lit("O"))
    recommendations = (
        recommend(orders, products)
        .filter("customer_id = 'counter'")
        .selectExpr("place", "int(product_id)")
    )
    assert_rows_equal(recommendations, enumerate(unpurchased_ids, 1))


def test_recommendations_outperform_best_seller_baseline(spark):
    data = DataFolder(spark, get_sample_dir("sf0.1"))
    (_, train_purchases), (_, test_purchases) = (
        count_orders_by_customer_product(connect_duckdb(data.path), condition)
        for condition in (BEFORE_CUTOFF_SQL, f"NOT {BEFORE_CUTOFF_SQL}")
    )
    best_sellers = Counter(
        product for order_counts in train_purchases.values() for product in order_counts
    ).most_common()
    baseline_recommendations = [
        (customer, product)
        for customer, order_counts in train_purchases.items()
        for product in islice(
            (product for product, _ in best_sellers if product not in order_counts), 10
        )
    ]
    recommendations = recommend(
        data.raw("orders").filter(col("landed_at") < models.TRAINING_CUTOFF),
        data.raw("products"),
    )

    def count_hits(pairs):
        return sum(product in test_purchases[customer] for customer, product in pairs)

    assert count_hits(
        collect_rows(recommendations.select("customer_id", "product_id"))
    ) > 1.1 * count_hits(baseline_recommendations)
