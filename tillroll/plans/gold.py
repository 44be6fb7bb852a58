"""Gold layer: the sales snapshot and the profit KPIs computed from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, grouping_id, lit, when

from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.joins import union_all
from tillroll.plans.silver import DATE_RECOVERED_COLUMN, enrich
from tillroll.plans.warehouse import BUILT_FROM_KEY, Warehouse
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import Table

GRAIN = ["category", "sub_category", "customer_id", "order_year"]
# Optional per-group counts that a snapshot can include alongside total profit.
COUNT_EXPRESSIONS = {
    "order_count": "count(*)",
    "recovered_count": f"count_if({DATE_RECOVERED_COLUMN})",
}

# Each KPI is total profit grouped by these columns.
KPIS = {
    "year": ["order_year"],
    "category_year": ["category", "order_year"],
    "customer": ["customer_id"],
    "customer_year": ["customer_id", "order_year"],
}


def sales_snapshot(enriched: DataFrame, count_columns: Sequence[str] = ()) -> DataFrame:
    """Aggregate profit and the requested `COUNT_EXPRESSIONS` by category, sub-category, customer and year."""
    count_exprs = (expr(COUNT_EXPRESSIONS[name]).alias(name) for name in count_columns)
    return enriched.groupBy(*GRAIN).agg(
        F.sum("profit").cast(TOTAL_TYPE).alias("total_profit"), *count_exprs
    )


def merge_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Merge snapshots by summing their measures per group."""
    combined = union_all(snapshots)
    return combined.groupBy(*GRAIN).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name not in GRAIN)
    )


def build_gold(warehouse: Warehouse) -> None:
    """Overwrite the snapshot from the enriched table, including counts if that table tracks recovered dates."""
    enriched = warehouse.enriched.read()
    totals = sales_snapshot(
        enriched,
        list(COUNT_EXPRESSIONS) if DATE_RECOVERED_COLUMN in enriched.columns else (),
    )
    warehouse.snapshot.overwrite(
        totals, {BUILT_FROM_KEY: warehouse.enriched.version().folders}
    )


def backfill_year(
    snapshot: Table,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    year: int,
) -> None:
    """Rebuild one year of the snapshot, joining only that year's orders. Other years are left unchanged."""
    enriched = enrich(orders.filter(F.year("order_date") == year), customers, products)
    snapshot.append(
        sales_snapshot(enriched, get_count_columns(snapshot)), replacing=[year]
    )


def get_count_columns(snapshot: Table) -> list[str]:
    """Return the `COUNT_EXPRESSIONS` columns present in a stored snapshot."""
    return [
        name for name in snapshot.version().schema.names if name in COUNT_EXPRESSIONS
    ]


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each changed group with its `change` (`insert`, `update` or `delete`), `old_profit` and `new_profit`."""
    combined = union_all(
        df.selectExpr(*GRAIN, f"total_profit AS {side}_profit", f"true AS in_{side}")
        for side, df in (("old", old_df), ("new", new_df))
    )
    comparison = combined.groupBy(*GRAIN).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in GRAIN)
    )
    change_expr = "CASE WHEN in_old IS NULL THEN 'insert' WHEN in_new IS NULL THEN 'delete' ELSE 'update' END AS change"
    changed_df = comparison.filter(
        "NOT (in_old <=> in_new AND old_profit <=> new_profit)"
    )
    return changed_df.selectExpr(*GRAIN, change_expr, "old_profit", "new_profit")


@scratch_scope()
def replace_and_publish(snapshot: Table, totals: DataFrame, changes: Table) -> None:
    """Overwrite the snapshot with `totals`, and `changes` with the diff from the old snapshot to the new one.

    The changes are written first, so a retry after a failure between the two writes produces the same diff.
    """
    totals = materialize(totals)
    changes.overwrite(
        diff_snapshots(
            snapshot.read() if snapshot.exists() else totals.limit(0), totals
        )
    )
    snapshot.overwrite(totals)


def compute_kpi(
    snapshot: DataFrame, name: str, coarser: str | None = None
) -> DataFrame:
    """Compute one of the `KPIS`. Null profits are ignored, and a group with only nulls has a null total.

    A `coarser` KPI, grouped by a subset of the columns, is computed in the same pass; `kpi` then labels each row.
    """
    total = F.sum("total_profit").cast("double").alias("total_profit")
    if coarser is None:
        return snapshot.groupBy(*KPIS[name]).agg(total)
    label = when(grouping_id() == 0, name).otherwise(coarser).alias("kpi")
    return snapshot.groupingSets([KPIS[name], KPIS[coarser]], *KPIS[name]).agg(
        total, label
    )


def compute_all_kpis(snapshot: DataFrame) -> DataFrame:
    """Return all four KPIs in one DataFrame, labeled by `kpi`. Columns that a KPI does not group by are null."""
    # Both customer KPIs have high cardinality, so computing them in one pass would double per-task memory.
    customer_kpis = (
        compute_kpi(snapshot, name).withColumn("kpi", lit(name))
        for name in ("customer", "customer_year")
    )
    all_kpis = union_all(
        [compute_kpi(snapshot, "category_year", coarser="year"), *customer_kpis]
    )
    return all_kpis.select(
        "kpi", "category", "customer_id", "order_year", "total_profit"
    )
