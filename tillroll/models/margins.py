"""Model the effect of discounts on profit: loss probability per order line and break-even discount per sub-category."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillroll.operators.joins import join_dimensions
from tillroll.plans.lines import get_latest_lines, get_first_records
from tillroll.storage.scratch import materialize

# Number of order lines at which a group's observed loss rate has the same weight as its prior.
_PRIOR_WEIGHT = 3
# Slopes of margin against discount at or above this threshold are treated as flat.
_FLAT_SLOPE_THRESHOLD = -0.001


def score_loss_risk(
    orders_df: DataFrame, products_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on order lines that landed before `cutoff` and score each later line with a `loss_probability`.

    The model is a lookup table of loss rates. A line's `terms` are its discount, rounded to 5% steps, and whether it
    is a sale or a return. The rate per sub-category and terms is shrunk towards the rate for the terms alone, which is
    shrunk towards the overall rate, so rare and unseen combinations back off smoothly. Training is one aggregation.
    """
    lines_df = get_latest_lines(
        orders_df, "product_id", "discount", "quantity", "price", "profit", "landed_at"
    )
    enriched_df = join_dimensions(
        lines_df,
        {"product_id": get_first_records(products_df, "product_id", "sub_category")},
        "left",
    )
    terms = expr(
        "struct(floor(discount * 20 + 0.5) AS step, int(sign(coalesce(price, quantity, 1))) AS direction)"
    )
    features_df = materialize(
        enriched_df.select(
            "row_id",
            (col("profit") < 0).alias("is_loss"),
            (col("landed_at") < cutoff).alias("is_past"),
            terms.alias("terms"),
            struct("sub_category", terms.alias("terms")).alias("deal"),
        )
    )
    training_groups = features_df.filter("is_past").groupBy("deal")
    loss_counts_df = materialize(
        training_groups.agg(
            count("is_loss").alias("lines"), count_if("is_loss").alias("losses")
        )
    )
    (overall_rate,) = loss_counts_df.agg(
        _smoothed_loss_rate(F.sum("losses"), F.sum("lines"), lit(0.5))
    ).first()
    rates_by_terms_df = loss_counts_df.groupBy("deal.terms").agg(
        _smoothed_loss_rate(F.sum("losses"), F.sum("lines"), lit(overall_rate)).alias(
            "rate"
        )
    )
    scoring_df = join_dimensions(
        features_df.filter("NOT is_past"),
        {"terms": rates_by_terms_df, "deal": loss_counts_df},
        "left",
    )
    probability = _smoothed_loss_rate(
        col("losses"), col("lines"), coalesce("rate", lit(overall_rate))
    )
    return scoring_df.select("row_id", "is_loss", probability.alias("loss_probability"))


def fit_margin_regressions(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of margin on discount per sub-category and compute the break-even discount.

    An order line's margin is its profit divided by its undiscounted price.
    """
    lines_df = get_latest_lines(orders_df, "product_id", "discount", "price", "profit")
    sales_df = lines_df.filter(
        "profit IS NOT NULL AND price > 0 AND discount >= 0 AND discount < 1"
    )
    enriched_df = join_dimensions(
        sales_df,
        {"product_id": get_first_records(products_df, "product_id", "sub_category")},
    )
    margin = expr("profit * (1 - discount) / price")
    has_discount_variance = F.min("discount") < F.max("discount")
    coefficients_df = enriched_df.groupBy("sub_category").agg(
        count("*").alias("line_count"),
        when(has_discount_variance, regr_intercept(margin, "discount")).alias(
            "intercept"
        ),
        when(has_discount_variance, regr_slope(margin, "discount")).alias("slope"),
    )
    return coefficients_df.withColumn(
        "break_even_discount",
        when(col("slope") < _FLAT_SLOPE_THRESHOLD, expr("-intercept / slope")),
    )


def _smoothed_loss_rate(
    loss_count: Column, line_count: Column, prior: Column
) -> Column:
    return coalesce(
        (loss_count + prior * _PRIOR_WEIGHT) / (line_count + _PRIOR_WEIGHT), prior
    )
