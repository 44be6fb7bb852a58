"""Market basket analysis. A basket is the set of distinct items that share an order id."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    size,
    sort_array,
)

from tillroll.functions.text import is_non_blank, is_non_empty
from tillroll.operators.joins import join_dimensions
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.plans.lines import get_first_records
from tillroll.storage.scratch import materialize


def find_product_pairs(raw_orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders, and compute their `lift`."""
    lines = raw_orders.filter(is_non_blank("order_id") & is_non_blank("product_id"))
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    item_counts = materialize(basket_items.groupBy("item").count())
    pairs = join_dimensions(
        materialize(find_frequent_pairs(basket_items, min_baskets)),
        {
            "item_a": item_counts.toDF("item_a", "baskets_a"),
            "item_b": item_counts.toDF("item_b", "baskets_b"),
        },
    )
    product_pairs = pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together",
        "baskets_a",
        "baskets_b",
    )
    return product_pairs.withColumn(
        "lift", col("together") * total_baskets / expr("double(baskets_a) * baskets_b")
    )


def find_sub_category_itemsets(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
) -> DataFrame:
    """Find sub-category itemsets that have at least `min_support` support and occur in at least `min_baskets` baskets."""
    products = get_first_records(raw_products, "product_id", "sub_category").filter(
        is_non_empty("sub_category")
    )
    lines = join_dimensions(
        raw_orders.filter(is_non_blank("order_id")).select("order_id", "product_id"),
        {"product_id": products},
    )
    # Basket size is bounded by the number of sub-categories, regardless of how many lines an order has.
    baskets = materialize(
        lines.groupBy("order_id")
        .agg(collect_set("sub_category").alias("items"))
        .select("items")
    )
    total_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    if total_baskets < min_count:
        baskets = baskets.limit(0)
    # FP-growth converts minSupport to a count by rounding up, so subtracting 0.5 yields exactly `min_count`.
    itemsets = (
        FPGrowth(minSupport=min(1.0, (min_count - 0.5) / total_baskets))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        sort_array("items").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total_baskets).alias("support"),
    )
