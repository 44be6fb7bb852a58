"""Segment customers with k-means on purchase volume, spend and discount usage."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit

from tillroll.functions.money import to_precise_decimal
from tillroll.functions.text import is_non_empty
from tillroll.plans.lines import get_latest_lines
from tillroll.session import run_concurrently
from tillroll.storage.scratch import materialize

FEATURES = ("ln(1 + line_count)", "ln(1 + greatest(spend, 0))", "mean_discount")

# k-means can converge to a poor local optimum, so fit with this many seeds and keep the lowest-cost model.
_NUM_RESTARTS = 3


def build_customer_features(orders_df: DataFrame) -> DataFrame:
    """Compute line count, spend and mean discount per customer, treating missing prices and discounts as zero."""
    lines_df = get_latest_lines(orders_df, "customer_id", "price", "discount").filter(
        is_non_empty("customer_id")
    )
    return (
        lines_df.fillna(0, ["price", "discount"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(to_precise_decimal("price")).cast("double").alias("spend"),
            avg(to_precise_decimal("discount")).cast("double").alias("mean_discount"),
        )
    )


def assign_segments(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers on their standardised `FEATURES` and add a zero-based `segment_no`."""
    features_df = materialize(features_df)
    feature_stats = features_df.agg(
        *(expr(f"array(avg({feature}), stddev_pop({feature}))") for feature in FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features_df.withColumn("segment_no", lit(0))
    scaled_features = (
        (expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments,
            tol=0.01,
            predictionCol="segment_no",
        ).fit(vectors_df)

    models = run_concurrently(
        features_df.sparkSession, fit_kmeans, range(_NUM_RESTARTS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors_df)
        .drop("features")
    )
