"""Profit reports on enriched orders. Sums are exact to the cent, and null keys form their own groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    grouping,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tillroll.functions.dates import to_month_index, month_index_to_date
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.joins import union_all
from tillroll.operators.ordered import Slices, with_window_columns
from tillroll.plans.gold import sales_snapshot
from tillroll.storage.scratch import materialize

_TOTAL_OR_ZERO = "coalesce(sum(profit), 0) AS total_profit"


def compute_subtotals(enriched: DataFrame) -> DataFrame:
    """Roll up orders, customers and profit by sub-category, by category and overall, per year and across all years."""
    levels = {
        "sub_category": ["category", "sub_category"],
        "category": ["category"],
        "all": [],
    }
    grouping_sets = [
        level + period for level in levels.values() for period in (["order_year"], [])
    ]
    per_customer = sales_snapshot(enriched, ["order_count"])
    totals = per_customer.groupingSets(
        grouping_sets, "category", "sub_category", "order_year"
    ).agg(
        get(lit(list(levels)), grouping("category") + grouping("sub_category")).alias(
            "product_level"
        ),
        expr("grouping(order_year) = 1 AS all_years"),
        F.sum("order_count").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("total_profit").alias("total_profit"),
    )
    return cast_decimals_to_double(
        totals.selectExpr(
            "product_level", "all_years", "* EXCEPT (product_level, all_years)"
        )
    )


def compare_year_over_year(enriched: DataFrame) -> DataFrame:
    """Aggregate customers and profit by year-over-year `movement`: `gained`, `lost`, `up`, `down` or `flat`."""
    totals = enriched.groupBy("customer_id", "order_year").agg(expr(_TOTAL_OR_ZERO))
    current_and_prior = totals.selectExpr(
        "customer_id",
        "stack(2, order_year, total_profit, NULL, order_year + 1, NULL, total_profit) AS (year, now, before)",
    )
    comparison = current_and_prior.groupBy("customer_id", "year").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    movement = expr(
        "CASE WHEN before IS NULL THEN 'gained' WHEN now IS NULL THEN 'lost'"
        " WHEN now > before THEN 'up' WHEN now < before THEN 'down' ELSE 'flat' END AS movement"
    )
    movements = materialize(
        comparison.groupBy(col("year").alias("order_year"), movement).agg(
            count("*").alias("customer_count"),
            expr("coalesce(sum(before), 0) AS prior_profit"),
            expr("coalesce(sum(now), 0) AS total_profit"),
        )
    )
    # Exclude the first year, which has no prior year, and the extra year generated past the end of the data.
    min_year, max_year = movements.agg(F.min("order_year"), F.max("order_year")).first()
    return cast_decimals_to_double(
        movements.filter(
            (col("order_year") > min_year) & (col("order_year") < max_year)
        )
    )


def rank_top_and_bottom_customers(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most and least profitable customers per category and year, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so no task sorts an entire category.
    """
    totals = enriched.groupBy("category", "order_year", "customer_id").agg(
        F.sum("profit").alias("total_profit")
    )
    stacked = totals.filter("total_profit IS NOT NULL").selectExpr(
        "*",
        "stack(2, 'best', -total_profit, 'worst', total_profit) AS (side, position)",
    )
    rank_window = Window.partitionBy("category", "order_year", "side").orderBy(
        "position", "customer_id"
    )
    ranked = stacked.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return cast_decimals_to_double(
        ranked.select(
            "category", "order_year", "side", "place", "customer_id", "total_profit"
        )
    )


def compute_profit_concentration(enriched: DataFrame) -> DataFrame:
    """Rank all customers by descending profit, with cumulative profit and its share of the grand total."""
    totals = materialize(enriched.groupBy("customer_id").agg(expr(_TOTAL_OR_ZERO)))
    grand_total = totals.agg(F.sum("total_profit").cast("double")).scalar()
    rank_input = totals.selectExpr("*", "-total_profit AS position", "1 AS one")
    slices = Slices.of(rank_input, None, ["position", "customer_id"])
    ranked = cast_decimals_to_double(
        with_window_columns(
            rank_input, slices, sums={"place": "one", "running_profit": "total_profit"}
        )
    )
    return ranked.drop("position", "one").withColumn(
        "running_share", try_divide("running_profit", grand_total)
    )


def compute_monthly_profit(enriched: DataFrame) -> DataFrame:
    """Return `total_profit` per category and `month` (see `to_month_index`), zero-filled over the order date range."""
    month = to_month_index("order_date").alias("month")
    monthly_totals = enriched.groupBy("category", month).agg(
        F.sum("profit").alias("profit")
    )
    dated_totals = materialize(monthly_totals).filter("month IS NOT NULL")
    min_month, max_month = dated_totals.agg(F.min("month"), F.max("month")).first()
    all_months = explode(sequence(lit(min_month or 0), lit(max_month or 0))).alias(
        "month"
    )
    month_spine = (
        dated_totals.select("category").distinct().select("category", all_months)
    )
    return (
        union_all([dated_totals, month_spine])
        .groupBy("category", "month")
        .agg(expr(_TOTAL_OR_ZERO))
    )


def compute_monthly_trend(enriched: DataFrame) -> DataFrame:
    """Compute monthly, year-to-date and trailing 12-month profit for each category."""
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", expr("month DIV 12")).orderBy("month")
    trend = compute_monthly_profit(enriched).select(
        "category",
        month_index_to_date("month").alias("month_start"),
        "total_profit",
        F.sum("total_profit").over(ytd_window).alias("year_to_date"),
        F.sum("total_profit")
        .over(category_window.rowsBetween(-11, 0))
        .alias("trailing_12"),
    )
    return cast_decimals_to_double(trend)


def compute_category_restatement(
    enriched: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Compute the profit reclassified from products' stored categories to their incoming ones, per year."""
    old_categories = stored_products.selectExpr(
        "product_id", "category AS old_category", "sub_category AS old_sub_category"
    )
    per_product = enriched.groupBy(
        "product_id", "order_year", "category", "sub_category"
    ).agg(count("*").alias("orders"), F.sum("profit").alias("profit"))
    is_unchanged = expr(
        "category <=> old_category AND sub_category <=> old_sub_category"
    )
    reclassified = per_product.join(old_categories, "product_id").filter(~is_unchanged)
    totals = reclassified.groupBy(
        "order_year", "old_category", "old_sub_category", "category", "sub_category"
    ).agg(
        count("*").alias("product_count"),
        F.sum("orders").alias("order_count"),
        F.sum("profit").alias("moved_profit"),
    )
    return cast_decimals_to_double(totals)
