"""Reports on the latest version of every order line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    try_divide,
    when,
    year,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.money import cast_decimals_to_double, to_precise_decimal
from tillroll.operators.joins import join_dimensions
from tillroll.plans.lines import get_latest_lines, get_first_records

HALF_CENT = 0.005


def summarize_by_territory(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Aggregate lines, customers, revenue, profit and annual revenue share by country, region, segment and year."""
    territory_cols = ["country", "region", "segment"]
    lines = get_latest_lines(raw_orders, "customer_id", "order_date", "price", "profit")
    joined = join_dimensions(
        lines,
        {
            "customer_id": get_first_records(
                raw_customers, "customer_id", *territory_cols
            )
        },
    )
    totals = joined.groupBy(
        *territory_cols, year(parse_date("order_date")).alias("order_year")
    ).agg(
        count("*").alias("line_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum(to_precise_decimal("price")).alias("revenue"),
        F.sum(to_precise_decimal("profit")).alias("total_profit"),
    )
    with_year_total = cast_decimals_to_double(
        totals.withColumn(
            "whole", F.sum("revenue").over(Window.partitionBy("order_year"))
        )
    )
    return with_year_total.withColumn(
        "revenue_share", try_divide("revenue", "whole")
    ).drop("whole")


def summarize_by_discount(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate lines, loss-making lines, units, revenue, profit and margin by sub-category and discount."""
    lines = get_latest_lines(
        raw_orders, "product_id", "discount", "quantity", "price", "profit"
    )
    joined = join_dimensions(
        lines,
        {
            "product_id": get_first_records(
                raw_products, "product_id", "category", "sub_category"
            )
        },
    )
    totals = joined.groupBy("category", "sub_category", "discount").agg(
        count("*").alias("line_count"),
        count_if(col("profit") < 0).alias("loss_count"),
        F.sum("quantity").alias("units"),
        F.sum(to_precise_decimal("price")).alias("revenue"),
        F.sum(to_precise_decimal("profit")).alias("total_profit"),
    )
    margin = when(col("revenue") >= HALF_CENT, col("total_profit") / col("revenue"))
    return cast_decimals_to_double(totals).withColumn("margin", margin)


def summarize_days_to_ship(raw_orders: DataFrame) -> DataFrame:
    """Compute mean, median and p95 days to ship by ship mode and year, and count missing and early ship dates.

    Percentiles are exact. They use a histogram of lines by days to ship, which the date range keeps small.
    """
    lines = get_latest_lines(raw_orders, "ship_mode", "order_date", "ship_date")
    parsed = lines.withColumns(
        {"ordered": parse_date("order_date"), "shipped": parse_date("ship_date")}
    )
    histogram = (
        parsed.withColumns(
            {"order_year": year("ordered"), "days": datediff("shipped", "ordered")}
        )
        .groupBy("ship_mode", "order_year", "days")
        .agg(count("ordered").alias("lines"))
        .filter("lines > 0")
        .withColumn("delays", expr("IF(days >= 0, lines, NULL)"))
    )
    window = Window.partitionBy("ship_mode", "order_year")
    valid_count = F.sum("delays")
    cumulative = histogram.withColumns(
        {
            "reached": valid_count.over(window.orderBy("days")),
            "whole": valid_count.over(window),
        }
    )
    return cumulative.groupBy("ship_mode", "order_year").agg(
        F.sum("lines").alias("line_count"),
        expr("sum(IF(days IS NULL, lines, 0)) AS undated_count"),
        expr("sum(IF(days < 0, lines, 0)) AS early_count"),
        expr("sum(days * delays) / sum(delays) AS mean_days"),
        expr("min(days) FILTER (WHERE 100 * reached >= 50 * whole) AS median_days"),
        expr("min(days) FILTER (WHERE 100 * reached >= 95 * whole) AS p95_days"),
    )
