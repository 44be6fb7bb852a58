"""Customer reports: cohort retention, point-in-time attributes and linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

from tillroll.functions.dates import to_month_index, month_index_to_date, parse_date
from tillroll.functions.text import is_non_blank, is_non_empty
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_dimensions
from tillroll.operators.ordered import as_of_join
from tillroll.storage.scratch import materialize

MIN_PHONE_DIGITS = 7


def compute_cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = raw_orders.filter(is_non_empty("customer_id")).select(
        "customer_id", parse_date("order_date").alias("day")
    )
    # The collected set is bounded by the number of calendar months, regardless of a customer's row count.
    months = orders.groupBy("customer_id").agg(
        collect_set(to_month_index("day")).alias("months")
    )
    activity = months.selectExpr("array_min(months) AS cohort", "months").selectExpr(
        "cohort", "explode(months) AS month"
    )
    active_counts = activity.groupBy("cohort", "month").agg(
        count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return active_counts.select(
        month_index_to_date("cohort").alias("cohort_month"),
        expr("month - cohort AS months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def join_customers_as_of_landing(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Join each distinct order row to its customer's country and segment as of the order's landing time."""
    common_cols = ["row_no", "customer_id", "landed_at"]
    customers = raw_customers.filter(is_non_empty("customer_id")).select(
        *common_cols, "country", "segment"
    )
    joined = as_of_join(
        raw_orders.select(*common_cols),
        customers,
        key="customer_id",
        on="landed_at",
        tiebreak="row_no",
    )
    return joined.selectExpr(
        "row_no",
        "customer_id",
        "earlier.row_no AS customer_row_no",
        "earlier.country",
        "earlier.segment",
    )


def find_linked_accounts(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids linked by shared emails or phones, returning each id with its group's minimum id and size."""
    customers = raw_customers.filter(is_non_blank("customer_id"))
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    # Emails contain an @ and phone numbers do not, so the two kinds of key cannot collide.
    contact_keys = array(
        when(col("email").contains("@"), lower(trim("email"))),
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = customers.select(
        col("customer_id").alias("a"), explode(contact_keys).alias("contact")
    ).dropna()
    # Link each customer to the minimum id sharing the contact, which needs only one edge per customer and contact.
    id_ranges = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    shared_contacts = id_ranges.filter("b != highest").drop("highest")
    edges = materialize(
        join_dimensions(contacts, {"contact": shared_contacts})
        .filter("a != b")
        .select("a", "b")
    )

    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = join_dimensions(components, {"component": groups}).withColumnRenamed(
        "node", "customer_id"
    )
    all_customers = (
        customers.select("customer_id").distinct().join(linked, "customer_id", "left")
    )
    return all_customers.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
