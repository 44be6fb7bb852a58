"""Cleansing jobs for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.functions.dates import parse_free_form_date
from tillroll.operators.profile import stack_tables
from tillroll.operators.rules import (
    cleanse_tables,
    passes_all,
    require_valid_patterns,
    rules_from_table,
)
from tillroll.plans.quarantine import quarantine_feed
from tillroll.plans.warehouse import FEEDS, ID_COLUMNS, Warehouse
from tillroll.queries.data import DataFolder
from tillroll.reports.feeds import (
    report_parsed_dates,
    classify_date_formats,
    suggest_name_repairs,
)
from tillroll.session import run_concurrently


def cleanse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per customer that has a valid id and an alphabetic name."""
    return DataFolder(spark, data_dir).cleansed("customers")


def cleanse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each valid product id."""
    return DataFolder(spark, data_dir).cleansed("products")


def cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each valid order id, with the order date parsed."""
    return DataFolder(spark, data_dir).cleansed("orders")


def cleanse_by_rule_set(
    spark: SparkSession, data_dir: str, rule_set: str = "finance"
) -> DataFrame:
    """Cleanse the feeds with one team's rule set, write them with all columns, and list the retained rows.

    Rule sets also contain rules meant for other tools, so rules that cannot be applied here are skipped.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    feeds = data.raw_feeds()
    candidate_rules = rules_from_table(
        data.table("cleansing_rules").filter(col("rule_set") == rule_set)
    )
    rules = [rule for rule in candidate_rules if rule.applies_to(feeds)]
    require_valid_patterns(spark, rules)
    cleansed_feeds = cleanse_tables(feeds, rules, ["row_no"])

    def write_and_count(feed: str) -> DataFrame:
        table = warehouse.table(f"cleansed_{feed}", f"silver/cleansed/{feed}")
        table.overwrite(cleansed_feeds[feed])
        return table.read().groupBy("row_no").agg(count("*").alias("copies"))

    return stack_tables(
        dict(zip(FEEDS, run_concurrently(spark, write_and_count, FEEDS)))
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rejected rows separately from the valid rows, and list them with the rejection reason."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)

    def quarantine_and_report(feed: str) -> DataFrame:
        _, quarantine_table = quarantine_feed(
            warehouse, feed, data.raw(feed), data.rules
        )
        return quarantine_table.read().selectExpr(
            "row_no",
            f"{ID_COLUMNS[feed]} AS own_id",
            "reason",
            "kept_row_no",
            "dropped",
        )

    return stack_tables(
        dict(zip(FEEDS, run_concurrently(spark, quarantine_and_report, FEEDS)))
    )


def normalize_order_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse mixed-format order dates and derive the year. With `strict`, unparseable values fail the job."""
    return report_parsed_dates(DataFolder(spark, data_dir).raw("orders"), strict)


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hand-typed ship dates that do not match any standard format."""
    return classify_date_formats(DataFolder(spark, data_dir).raw("orders"), "ship_date")


def resolve_ship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ship date of each distinct order row, accepting standard, hand-typed and loose formats."""
    ship_dates_df = (
        DataFolder(spark, data_dir)
        .raw("orders")
        .selectExpr("row_no", "ship_date AS raw_text")
        .distinct()
    )
    return ship_dates_df.withColumn("ship_date", parse_free_form_date("raw_text"))


def repair_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for names that fail validation, so those customers' orders can be retained."""
    data = DataFolder(spark, data_dir)
    name_rules = [rule for rule in data.rules if rule.column == "customer_name"]
    return suggest_name_repairs(data.raw("customers"), passes_all(name_rules))
