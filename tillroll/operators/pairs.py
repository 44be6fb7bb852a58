"""Count item pairs that co-occur in multiple baskets exactly, without enumerating every pair in a large basket.

A pair that shares `t` baskets must share one that is not among the `t - 1` largest baskets of either item (prefix
filtering, as in set similarity joins). Each item's largest baskets are therefore deferred: candidates are generated
from the rest, and deferred baskets are only probed for those candidates. A catch-all basket thus generates no pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillroll.operators.joins import join_dimensions
from tillroll.storage.scratch import materialize

# Baskets with more items than this count as large; their non-deferred items are split into blocks of about this size.
BLOCK_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_baskets` baskets, with the count in `together`.

    `basket_items` must have distinct (`basket`, `item`) rows. It is read more than once, so it should be materialized.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_size)
    )
    items_with_size = join_dimensions(basket_items, {"basket": large_baskets}, "left")
    large_basket_items = materialize(items_with_size.filter("size IS NOT NULL"))

    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    largest_baskets = large_basket_items.withColumn(
        "place", row_number().over(size_window)
    ).filter(col("place") < min_baskets)
    deferred = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    remaining = join_dimensions(items_with_size, {"item": deferred}, "left").filter(
        "aside IS NULL OR NOT array_contains(aside, basket)"
    )

    pair_counts = (
        _generate_pairs_by_block(remaining, block_size)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("together"))
    )
    return _add_deferred_baskets(pair_counts, deferred, large_basket_items, min_baskets)


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs separately for each pair of blocks, so no row or task holds an entire large basket."""
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    replicated = basket_items.select(
        "basket",
        "item",
        pmod(xxhash64("item"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block_pairs = replicated.withColumns(
        {"low": least("own", "partner"), "high": greatest("own", "partner")}
    )
    block_items = block_pairs.groupBy("basket", "low", "high").agg(
        collect_list(expr("IF(own = low, item, NULL)")).alias("lows"),
        collect_list(expr("IF(own = low, NULL, item)")).alias("highs"),
    )
    return (
        block_items.selectExpr(
            "low = high AS same_block",
            "explode(lows) AS one",
            "IF(low = high, lows, highs) AS others",
        )
        .selectExpr("same_block", "one", "explode(others) AS other")
        .filter("one < other OR NOT same_block")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _add_deferred_baskets(
    pair_counts: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add deferred baskets to the pair counts and return the pairs that reach `min_baskets`.

    A basket deferred for both items contains both. A basket deferred for only one is probed for the other.
    """
    deferred_lookups = {
        "item_a": deferred.toDF("item_a", "a"),
        "item_b": deferred.toDF("item_b", "b"),
    }
    both_have_deferred = isnotnull("a") & isnotnull("b")
    candidates = join_dimensions(pair_counts, deferred_lookups, "left").filter(
        both_have_deferred | (col("together") >= min_baskets)
    )
    candidates = materialize(candidates).withColumns(
        {side: coalesce(side, array()) for side in "ab"}
    )
    pairs_to_probe = candidates.selectExpr(
        "item_a",
        "item_b",
        "together + size(array_intersect(a, b)) AS certain",
        "concat(transform(array_except(a, b), x -> struct(x AS basket, item_b AS item)),"
        "       transform(array_except(b, a), x -> struct(x AS basket, item_a AS item))) AS probes",
    ).filter(col("certain") + size("probes") >= min_baskets)
    probe_results = join_dimensions(
        pairs_to_probe.select(
            "item_a", "item_b", "certain", explode_outer("probes").alias("probe")
        ),
        {
            "probe": large_basket_items.selectExpr(
                "struct(basket, item) AS probe", "true AS hit"
            )
        },
        "left",
    )
    totals = probe_results.groupBy("item_a", "item_b").agg(
        (F.max("certain") + count("hit")).alias("together")
    )
    return totals.filter(col("together") >= min_baskets)
