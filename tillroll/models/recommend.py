"""Recommend products based on the purchases of customers who share an anchor product.

A customer's anchor product (`staple`) is their highest-affinity product: one that they order often and that has a
high repeat purchase rate. Each anchor product has a product ranking (`chart`), with a global ranking as the fallback.
Candidates are the top-ranked products that the customer has not purchased, so the cost scales with the number of
purchases rather than with the cross join of customers and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from tillroll.functions.text import is_non_empty
from tillroll.operators.joins import join_dimensions, union_all
from tillroll.operators.ordered import Slices, with_window_columns
from tillroll.storage.scratch import materialize

# Pseudo-count of customers added to rate denominators to down-weight small samples.
SHRINKAGE = 50
# Weight of a product's global purchase rate relative to its rate among customers with the same anchor product.
BEST_SELLER_WEIGHT = 0.5

# Key of the global ranking. It cannot collide with an anchor product ID, which is never empty.
_GLOBAL_RANKING_KEY = ""
_RANKS_PER_PAGE = 256


def recommend(
    orders_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's `top_n` catalogue products by `score`, excluding those they have already ordered.

    `staple` is the anchor product behind the recommendation, or null if it comes only from the global ranking.
    """
    if top_n > _RANKS_PER_PAGE:
        raise ValueError(
            f"At most {_RANKS_PER_PAGE} products can be recommended to a customer"
        )
    catalogue_df = (
        products_df.filter(is_non_empty("product_id"))
        .select("product_id", lit(True).alias("listed"))
        .distinct()
    )
    purchases_df = materialize(
        join_dimensions(
            _count_purchases(orders_df), {"product_id": catalogue_df}, "left"
        )
    )
    product_stats_df = materialize(
        union_all([purchases_df.filter("listed"), catalogue_df])
        .groupBy("product_id")
        .agg(
            count("customer_id").alias("buyers"),
            count_if(col("orders") > 1).alias("loyal_buyers"),
        )
    )
    customers_df = materialize(
        _assign_customer_rankings(purchases_df, product_stats_df)
    )
    interactions_df = join_dimensions(
        purchases_df.filter("listed"), {"customer_id": customers_df}
    ).withColumn("chart", explode("charts"))
    rankings_df = materialize(
        _build_rankings(interactions_df, customers_df, product_stats_df)
    )

    rank_lookup_df = rankings_df.select(
        struct("chart", "product_id").alias("entry"), "rank"
    )
    purchased_ranks_df = join_dimensions(
        interactions_df.withColumn("entry", struct("chart", "product_id")),
        {"entry": rank_lookup_df},
    )
    unpurchased_ranks_df = materialize(
        _find_unpurchased_ranks(customers_df, purchased_ranks_df, top_n)
    ).withColumn("slot", struct("chart", "rank"))
    candidates_df = join_dimensions(
        unpurchased_ranks_df,
        {
            "slot": rankings_df.select(
                struct("chart", "rank").alias("slot"), "product_id", "score"
            )
        },
    )

    grouped_candidates = candidates_df.repartition("customer_id").groupBy(
        "customer_id", "product_id"
    )
    deduplicated_df = grouped_candidates.agg(
        F.max("score").alias("score"), F.max("chart").alias("chart")
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    anchor_product = nullif("chart", lit(_GLOBAL_RANKING_KEY))
    ranked_df = deduplicated_df.select(
        "customer_id",
        rank.alias("place"),
        "product_id",
        anchor_product.alias("staple"),
        "score",
    )
    return ranked_df.filter(col("place") <= top_n)


def _count_purchases(orders_df: DataFrame) -> DataFrame:
    customer_orders_df = orders_df.filter(is_non_empty("customer_id"))
    return customer_orders_df.groupBy("customer_id", "product_id").agg(
        count_distinct(struct("order_id")).alias("orders")
    )


def _assign_customer_rankings(
    purchases_df: DataFrame, product_stats_df: DataFrame
) -> DataFrame:
    """Return each customer's ranking keys (`charts`) and number of catalogue products purchased (`bought`)."""
    affinity = col("orders") * col("loyal_buyers") / (col("buyers") + SHRINKAGE)
    anchor_product = F.max(when(affinity > 0, struct(affinity, "product_id")))[
        "product_id"
    ]
    return (
        join_dimensions(purchases_df, {"product_id": product_stats_df}, "left")
        .groupBy("customer_id")
        .agg(
            array_compact(array(anchor_product, lit(_GLOBAL_RANKING_KEY))).alias(
                "charts"
            ),
            count("listed").alias("bought"),
        )
    )


def _build_rankings(
    interactions_df: DataFrame, customers_df: DataFrame, product_stats_df: DataFrame
) -> DataFrame:
    """Compute each product's `score` and `rank` per ranking. Unsold products come last in the global ranking."""
    buyer_counts_df = (
        interactions_df.filter(col("chart") != _GLOBAL_RANKING_KEY)
        .groupBy("chart", "product_id")
        .agg(count("*").alias("votes"))
    )
    global_entries_df = product_stats_df.select(
        lit(_GLOBAL_RANKING_KEY).alias("chart"), "product_id", lit(0).alias("votes")
    )
    customer_counts_df = (
        customers_df.select(explode("charts").alias("chart"))
        .groupBy("chart")
        .agg(count("*").alias("readers"))
    )
    entries_df = join_dimensions(
        buyer_counts_df.unionByName(global_entries_df),
        {"chart": customer_counts_df, "product_id": product_stats_df},
    )
    global_purchase_rate = col("buyers") / max(customers_df.count(), 1)
    score = (
        col("votes") / (col("readers") + SHRINKAGE)
        + global_purchase_rate * BEST_SELLER_WEIGHT
    )
    scored_df = materialize(
        entries_df.select("chart", "product_id", score.alias("score"))
    )
    rank_input_df = scored_df.selectExpr("*", "-score AS position", "1 AS one")
    ranked_df = with_window_columns(
        rank_input_df,
        Slices.of(rank_input_df, "chart", ["position", "product_id"]),
        sums={"rank": "one"},
    )
    return ranked_df.drop("position", "one")


def _find_unpurchased_ranks(
    customers_df: DataFrame, purchased_ranks_df: DataFrame, top_n: int
) -> DataFrame:
    """Return ranks of unpurchased products, including at least the first `top_n` per customer and ranking.

    Those ranks are at most `top_n` plus the number of products purchased. Rankings are paginated to bound array sizes
    for customers who have bought nearly everything. A purchased rank near the end of a page adds the next page too.
    """
    first_pages_df = customers_df.select(
        "customer_id", explode("charts").alias("chart"), lit(0).alias("page")
    )
    top_purchased_df = purchased_ranks_df.filter(
        col("rank") <= col("bought") + top_n
    ).select("customer_id", "chart", "rank")
    pages = expr(
        f"sequence((rank - 1) DIV {_RANKS_PER_PAGE}, (rank - 1 + {top_n}) DIV {_RANKS_PER_PAGE})"
    )
    page_entries_df = union_all(
        [first_pages_df, top_purchased_df.withColumn("page", explode(pages))]
    )
    purchased_by_page_df = page_entries_df.groupBy("customer_id", "chart", "page").agg(
        collect_list("rank").alias("taken")
    )
    candidate_ranks = expr(
        f"sequence(page * {_RANKS_PER_PAGE} + 1, page * {_RANKS_PER_PAGE} + least({_RANKS_PER_PAGE}, size(taken) + {top_n}))"
    )
    unpurchased_ranks = F.slice(array_except(candidate_ranks, "taken"), 1, top_n)
    return purchased_by_page_df.select(
        "customer_id", "chart", explode(unpurchased_ranks).alias("rank")
    )
