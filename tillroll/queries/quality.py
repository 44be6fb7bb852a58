"""Data quality reports for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.profile import (
    find_key_conflicts,
    preview,
    profile_text_columns,
    stack_tables,
    count_violations,
)
from tillroll.plans.silver import FEED_COLUMNS, DIMENSIONS
from tillroll.plans.warehouse import ID_COLUMNS
from tillroll.queries.data import DataFolder
from tillroll.reports.customers import find_linked_accounts
from tillroll.reports.feeds import find_ambiguous_dates
from tillroll.reports.losses import (
    find_near_miss_ids,
    find_orphan_orders,
    build_reconciliation,
)
from tillroll.reports.prices import find_price_mismatches
from tillroll.storage.scratch import materialize


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from each feed as a spot check after a load."""
    feeds = DataFolder(spark, data_dir).raw_feeds()
    return preview(
        {
            feed: df.selectExpr("row_no", f"{ID_COLUMNS[feed]} AS own_id")
            for feed, df in feeds.items()
        }
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the feeds to help choose cleansing rules and keys."""
    feeds = DataFolder(spark, data_dir).raw_feeds()
    return stack_tables({feed: profile_text_columns(df) for feed, df in feeds.items()})


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each team's filter rules, counting the rows that fail each rule and those that fail only that rule."""
    data = DataFolder(spark, data_dir)
    return count_violations(data.raw_feeds(), data.table("cleansing_rules"))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys whose rows have conflicting values in a column retained in silver."""
    return stack_tables(
        {
            feed: find_key_conflicts(
                df,
                ID_COLUMNS[feed],
                [name for name in FEED_COLUMNS[feed] if name != ID_COLUMNS[feed]],
            )
            for feed, df in DataFolder(spark, data_dir).raw_feeds().items()
        }
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleansed orders dropped by the dimension joins, with the unmatched dimension and the reason."""
    data = DataFolder(spark, data_dir)
    return find_orphan_orders(data.raw_feeds(), data.stored_dimensions(), data.rules)


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids that fail to join only because of case or padding, and suggest corrections."""
    data = DataFolder(spark, data_dir)
    orders = materialize(
        data.cleansed("orders").select("customer_id", "product_id", "profit")
    )
    near_misses = {
        ID_COLUMNS[feed]: find_near_miss_ids(
            orders, data.cleansed(feed), ID_COLUMNS[feed]
        )
        for feed in DIMENSIONS
    }
    return stack_tables(near_misses, "column_name")


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze profit with KPI profit for each year."""
    data = DataFolder(spark, data_dir)
    return build_reconciliation(data.raw_feeds(), data.rules)


def ambiguous_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates with an ambiguous day and month, and flag those that month-first parsing likely gets wrong."""
    return find_ambiguous_dates(DataFolder(spark, data_dir).raw("orders"))


def price_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose amount differs by more than a cent from the expected amount at every list price."""
    data = DataFolder(spark, data_dir)
    return find_price_mismatches(data.raw("orders"), data.raw("products"))


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked directly or transitively by a shared email address or phone number."""
    return find_linked_accounts(DataFolder(spark, data_dir).raw("customers"))
