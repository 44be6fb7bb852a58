"""Reconciliation reports on the orders and profit dropped between bronze and the KPIs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    get,
    lit,
    trim,
    upper,
    when,
    year,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.money import cast_decimals_to_double, round_to_cents
from tillroll.functions.text import is_non_blank, is_non_empty
from tillroll.operators.joins import join_dimensions, union_all
from tillroll.operators.rules import (
    Rule,
    apply_filters,
    cleanse,
    passes_all,
    get_table_rules,
)
from tillroll.plans.silver import DIMENSIONS, cleanse_feed
from tillroll.plans.warehouse import ID_COLUMNS


def find_orphan_orders(
    raw: Mapping[str, DataFrame], stored: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return the cleansed orders dropped by the dimension joins, with a lookup status for each join key.

    The status is `ok`, `no_id`, `stored_only` (seen only in earlier runs) or `unknown`. If all rows for an id
    fail validation, the status is `bad_name` for a customer and `rejected` for a product.
    """
    columns = ["order_id", "customer_id", "product_id", "profit"]
    orders = cleanse(
        raw["orders"], get_table_rules(rules, "orders"), ["row_no"], columns
    )
    status_lookups, status_cols = {}, {}
    for feed, rejected_status in zip(DIMENSIONS, ("bad_name", "rejected")):
        key = ID_COLUMNS[feed]
        incoming_keys = raw[feed].select(
            key,
            when(passes_all(get_table_rules(rules, feed)), 0)
            .otherwise(1)
            .alias("standing"),
        )
        all_keys = incoming_keys.unionByName(
            stored[feed].select(key, lit(2).alias("standing"))
        )
        status_lookups[key] = all_keys.groupBy(key).agg(F.min("standing").alias(feed))
        status = coalesce(
            get(lit(["ok", rejected_status, "stored_only"]), feed), lit("unknown")
        )
        status_cols[key.replace("_id", "_status")] = when(
            is_non_empty(key), status
        ).otherwise("no_id")
    joined = join_dimensions(orders, status_lookups, "left").withColumns(status_cols)
    return joined.filter("customer_status != 'ok' OR product_status != 'ok'").select(
        *orders.columns, *status_cols
    )


def find_near_miss_ids(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return cleansed order counts and profit for ids that match the dimension only after trimming and uppercasing.

    `suggested_id` is the lowest matching dimension id, and `candidates` is the number of matching ids.
    """
    normalized_key = upper(trim(key)).alias("folded")
    candidates = (
        dimension.filter(is_non_blank(key))
        .groupBy(normalized_key)
        .agg(F.min(key).alias("suggested_id"), count("*").alias("candidates"))
    )
    totals = orders.groupBy(key).agg(
        count("*").alias("order_count"),
        F.sum(round_to_cents("profit")).alias("total_profit"),
    )
    near_misses = join_dimensions(
        totals.select("*", normalized_key), {"folded": candidates}
    ).join(dimension, key, "left_anti")
    return cast_decimals_to_double(near_misses).selectExpr(
        f"{key} AS sent_id", "suggested_id", "candidates", "order_count", "total_profit"
    )


def build_reconciliation(
    raw: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Aggregate all order rows and their profit by year and outcome: the step that drops them, or `reported`.

    Every row with an id is first counted as a duplicate. Offsetting -1/+1 entries then move each row retained by
    deduplication to its actual outcome, which avoids joining all rows back to the deduplicated ones.
    """
    has_id = passes_all(get_table_rules(rules, "orders"))
    initial_entries = raw["orders"].select(
        year(parse_date("order_date")).alias("order_year"),
        round_to_cents("profit").alias("profit"),
        when(has_id, "repeated_order_id").otherwise("no_order_id").alias("outcome"),
        lit(1).alias("sign"),
    )
    key_lookups = {}
    for feed in DIMENSIONS:
        valid_rows = apply_filters(raw[feed], get_table_rules(rules, feed))
        key_lookups[ID_COLUMNS[feed]] = valid_rows.select(
            ID_COLUMNS[feed], lit(True).alias(feed)
        ).distinct()
    outcome_sql = "CASE WHEN customers IS NULL THEN 'no_customer' WHEN products IS NULL THEN 'no_product' ELSE 'reported' END"
    adjustments = join_dimensions(
        cleanse_feed("orders", raw["orders"], rules, ["row_no"]), key_lookups, "left"
    ).select(
        year("order_date").alias("order_year"),
        round_to_cents("profit").alias("profit"),
        expr(f"stack(2, 'repeated_order_id', -1, {outcome_sql}, 1) AS (outcome, sign)"),
    )
    net_totals = (
        union_all([initial_entries, adjustments])
        .groupBy("order_year", "outcome")
        .agg(
            F.sum("sign").alias("row_count"),
            expr(
                "IF(sum(IF(profit IS NULL, 0, sign)) > 0, sum(IF(sign > 0, profit, -profit)), NULL) AS total_profit"
            ),
        )
    )
    return cast_decimals_to_double(net_totals.filter("row_count > 0"))
