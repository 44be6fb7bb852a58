"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty datasets."""

import pytest

from tests.support import assert_matches_sql
from tillroll.queries import (
    cleansing,
    cleansing_sql,
    gold,
    gold_sql,
    maintenance,
    maintenance_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    sales,
    sales_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    refresh.refresh_hand_typed_orders: refresh_sql.HAND_TYPED_SNAPSHOT,
    cleansing.cleanse_customers: cleansing_sql.CLEANSED_CUSTOMERS,
    cleansing.cleanse_products: cleansing_sql.CLEANSED_PRODUCTS,
    cleansing.cleanse_orders: cleansing_sql.CLEANSED_ORDERS,
    cleansing.cleanse_by_rule_set: cleansing_sql.FINANCE_SURVIVORS,
    cleansing.quarantine_rejected_rows: cleansing_sql.REJECTED_ROWS,
    cleansing.normalize_order_dates: cleansing_sql.ORDER_DATES,
    cleansing.parse_free_form_dates: cleansing_sql.SHIP_DATE_SPELLINGS,
    cleansing.resolve_ship_dates: cleansing_sql.RESOLVED_SHIP_DATES,
    cleansing.repair_customer_names: cleansing_sql.REPAIRED_NAMES,
    quality.profile_raw_columns: quality_sql.COLUMN_PROFILES,
    quality.rule_violation_counts: quality_sql.RULE_VIOLATIONS,
    quality.duplicate_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.orphan_orders: quality_sql.ORPHAN_ORDERS,
    quality.near_miss_ids: quality_sql.NEAR_MISS_IDS,
    quality.profit_reconciliation: quality_sql.PROFIT_RECONCILIATION,
    quality.ambiguous_order_dates: quality_sql.AMBIGUOUS_DATES,
    quality.price_list_mismatches: quality_sql.PRICE_MISMATCHES,
    quality.link_duplicate_customers: quality_sql.LINKED_CUSTOMERS,
    silver.silver_build: silver_sql.ENRICHED_ORDERS,
    silver.upsert_customers: silver_sql.UPSERTED_CUSTOMERS,
    silver.upsert_products: silver_sql.UPSERTED_PRODUCTS,
    silver.first_load_then_upsert: silver_sql.PRODUCTS_AFTER_DELIVERIES,
    silver.customer_history: silver_sql.CUSTOMER_VERSIONS,
    silver.orders_with_customer_as_of: silver_sql.ORDERS_WITH_CUSTOMER_AS_OF,
    silver.enrich_order_lines: silver_sql.ENRICHED_LINES,
    silver.enrich_with_merged_dimensions: silver_sql.ENRICHED_FROM_MERGED,
    gold.gold_build: gold_sql.SALES_SNAPSHOT,
    gold.kpi_profit_by_year: gold_sql.PROFIT_BY_YEAR,
    gold.kpi_profit_by_category_year: gold_sql.PROFIT_BY_CATEGORY_YEAR,
    gold.kpi_profit_by_customer: gold_sql.PROFIT_BY_CUSTOMER,
    gold.kpi_profit_by_customer_year: gold_sql.PROFIT_BY_CUSTOMER_YEAR,
    maintenance.upsert_order_lines: maintenance_sql.UPSERTED_LINES,
    maintenance.snapshot_incremental_update: maintenance_sql.SNAPSHOT_WITH_ORDER_COUNTS,
    maintenance.backfill_one_year: maintenance_sql.BACKFILLED_SNAPSHOT,
    maintenance.publish_snapshot_changes: maintenance_sql.SNAPSHOT_CHANGES,
    maintenance.erase_inactive_customers: maintenance_sql.TOTALS_AFTER_ERASURE,
    sales.profit_subtotals: sales_sql.PROFIT_SUBTOTALS,
    sales.profit_year_over_year: sales_sql.YEAR_OVER_YEAR,
    sales.top_customers: sales_sql.TOP_CUSTOMERS,
    sales.customer_profit_concentration: sales_sql.PROFIT_CONCENTRATION,
    sales.monthly_profit_trend: sales_sql.MONTHLY_TREND,
    sales.category_restatement: sales_sql.CATEGORY_RESTATEMENT,
    sales.profit_by_territory: sales_sql.PROFIT_BY_TERRITORY,
    sales.profit_by_discount: sales_sql.PROFIT_BY_DISCOUNT,
    sales.shipping_delays: sales_sql.SHIPPING_DELAYS,
    sales.cohort_retention: sales_sql.COHORT_RETENTION,
    sales.products_bought_together: sales_sql.PRODUCT_PAIRS,
    sales.frequent_baskets: sales_sql.FREQUENT_SETS,
    models.fit_discount_margin: models_sql.DISCOUNT_MARGIN_FITS,
    models.forecast_category_profit: models_sql.PROFIT_FORECAST,
    streams.stream_cleanse_orders: cleansing_sql.CLEANSED_ORDERS,
    streams.stream_enrich_lines: streams_sql.ROUTED_LINES,
    streams.stream_sales_snapshot: gold_sql.SALES_SNAPSHOT,
    streams.stream_upsert_customers: streams_sql.LATEST_CUSTOMERS,
    streams.stream_orders_await_customers: streams_sql.SETTLED_ORDERS,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
