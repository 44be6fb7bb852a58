"""Queries that fit statistical and ML models to the feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.categories import predict_sub_categories
from tillroll.models.forecast import forecast_next_year
from tillroll.models.margins import fit_margin_regressions, score_loss_risk
from tillroll.models.recommend import recommend
from tillroll.models.segments import build_customer_features, assign_segments
from tillroll.queries.data import DataFolder
from tillroll.reports.profit import compute_monthly_profit

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase volume, spend and discount usage."""
    return assign_segments(
        build_customer_features(DataFolder(spark, data_dir).raw("orders"))
    )


def predict_loss_lines(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a loss-risk model on order lines before `cutoff` and score the later lines."""
    data = DataFolder(spark, data_dir)
    return score_loss_risk(data.raw("orders"), data.raw("products"), cutoff)


def fit_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each sub-category and compute its break-even discount."""
    data = DataFolder(spark, data_dir)
    return fit_margin_regressions(data.raw("orders"), data.raw("products"))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing sub-categories from product names, for products whose profit is otherwise grouped under null."""
    return predict_sub_categories(DataFolder(spark, data_dir).raw("products"))


def forecast_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's monthly profit for the next twelve months."""
    return forecast_next_year(
        compute_monthly_profit(DataFolder(spark, data_dir).enriched())
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not yet bought, based on customers with the same top product."""
    data = DataFolder(spark, data_dir)
    return recommend(data.raw("orders"), data.raw("products"))
