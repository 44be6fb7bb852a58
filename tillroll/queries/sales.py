"""Reports on sales and profit beyond the four KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.data import DataFolder
from tillroll.reports import baskets, customers, lines, profit


def profit_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit and customer counts by sub-category, category and overall, per year and across all years."""
    return profit.compute_subtotals(DataFolder(spark, data_dir).enriched())


def profit_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year profit change by gained, lost, growing, shrinking and flat customers."""
    return profit.compare_year_over_year(DataFolder(spark, data_dir).enriched())


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least profitable customers for each category and year."""
    return profit.rank_top_and_bottom_customers(DataFolder(spark, data_dir).enriched())


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, with running totals to show profit concentration."""
    return profit.compute_profit_concentration(DataFolder(spark, data_dir).enriched())


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit per category, with year-to-date and trailing twelve-month totals."""
    return profit.compute_monthly_trend(DataFolder(spark, data_dir).enriched())


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit reclassified between categories when this delivery overwrites the stored products."""
    data = DataFolder(spark, data_dir)
    return profit.compute_category_restatement(data.enriched(), data.stored("products"))


def profit_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly revenue, profit and customer counts by customer country, region and segment."""
    data = DataFolder(spark, data_dir)
    return lines.summarize_by_territory(data.raw("orders"), data.raw("customers"))


def profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit by sub-category and discount to show which discount levels are unprofitable."""
    data = DataFolder(spark, data_dir)
    return lines.summarize_by_discount(data.raw("orders"), data.raw("products"))


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment by ship mode and year, with counts of missing and invalid ship dates."""
    return lines.summarize_days_to_ship(DataFolder(spark, data_dir).raw("orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first order month, and count how many order again in each later month."""
    return customers.compute_cohort_retention(DataFolder(spark, data_dir).raw("orders"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, and compute their lift."""
    return baskets.find_product_pairs(DataFolder(spark, data_dir).raw("orders"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of sub-categories ordered together, with no limit on itemset size."""
    data = DataFolder(spark, data_dir)
    return baskets.find_sub_category_itemsets(data.raw("orders"), data.raw("products"))
