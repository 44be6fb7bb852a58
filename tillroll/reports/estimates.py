"""Approximate aggregates from fixed-size sketches, computed in one scan without shuffling ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.text import quoted
from tillroll.operators.joins import join_dimensions
from tillroll.plans.lines import get_first_records

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2**14 registers give distinct counts a standard error below 1%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, a value's frequency error is at most 0.03% of the total row count.
_TRACKED_VALUES = 10_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_monthly_sketches(raw_orders: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of customer and order ids for each order month."""
    orders = raw_orders.withColumn("month", trunc(parse_date("order_date"), "month"))
    monthly_sketches = orders.groupBy("month").agg(
        count("month").alias("row_count"),
        hll_sketch_agg(expr("nullif(customer_id, '')"), _REGISTER_BITS).alias(
            "customers"
        ),
        hll_sketch_agg(expr("nullif(order_id, '')"), _REGISTER_BITS).alias("orders"),
    )
    return monthly_sketches.filter("row_count > 0")


def estimate_activity(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into row counts and distinct customer and order estimates by month, year and `all`."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def estimate_profit_quantiles(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of row-level profit per category. Each estimate is a value observed in that category."""
    profits = raw_orders.filter("profit IS NOT NULL").select("product_id", "profit")
    joined = join_dimensions(
        profits,
        {"product_id": get_first_records(raw_products, "product_id", "category")},
    )
    estimates = percentile_approx(
        "profit", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = joined.groupBy("category").agg(
        count("*").alias("line_count"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = quantiles.select(
        "*", explode("estimates").alias("percentile", "profit_estimate")
    )
    return exploded.select("category", "percentile", "line_count", "profit_estimate")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values occurring in at least `min_share` of rows per string column; slightly rarer ones may be included."""
    threshold = min_share * 0.9
    if threshold * _TRACKED_VALUES < 10:
        raise ValueError(
            f"A share of {min_share} is too small to be told from the sketches' error"
        )
    k = int(1 / threshold) + 50
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(
        count("*").alias("_rows"),
        *(
            expr(f"approx_top_k_accumulate({quoted(name)}, {_TRACKED_VALUES})").alias(
                name
            )
            for name in columns
        ),
    )
    combine_exprs = (
        f"approx_top_k_combine({quoted(name)}, {_TRACKED_VALUES})" for name in columns
    )
    top_k_cols = (
        expr(f"approx_top_k_estimate({sketch}, {k})") for sketch in combine_exprs
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("_rows").alias("total_rows"),
        map_from_arrays(lit(list(columns)), array(*top_k_cols)).alias("tops"),
    )
    frequencies = merged.selectExpr(
        "explode(tops) AS (column_name, top)", "total_rows"
    ).selectExpr("column_name", "inline(top) AS (id_value, row_estimate)", "total_rows")
    return frequencies.filter(
        isnotnull("id_value") & (col("row_estimate") >= col("total_rows") * threshold)
    )
