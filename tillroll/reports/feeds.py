"""Data quality reports on ids, dates and names in the raw feeds."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    pandas_udf,
    when,
    year,
)

from tillroll.functions.dates import (
    parse_date,
    parse_day_first,
    parse_hand_typed_date,
    to_utc_date,
)
from tillroll.functions.text import is_non_empty, keep_letters_and_spaces

LATE_AFTER_DAYS = 7


def feed_health(raw_orders: DataFrame) -> DataFrame:
    """Count rows, missing ids, unparseable dates and late arrivals per UTC landing date. Also supports streaming."""
    landing_date = to_utc_date("landed_at")
    row_metrics = raw_orders.select(
        landing_date.alias("landed_day"),
        is_non_empty("order_id").alias("has_id"),
        datediff(landing_date, parse_date("order_date")).alias("lag_days"),
    )
    return row_metrics.groupBy("landed_day").agg(
        count("*").alias("row_count"),
        count_if(~col("has_id")).alias("bad_id_count"),
        count_if(isnull("lag_days")).alias("bad_date_count"),
        count_if(col("lag_days") > LATE_AFTER_DAYS).alias("late_count"),
        F.max("lag_days").alias("max_lag_days"),
    )


def report_parsed_dates(raw_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct row's raw and parsed order date. With `strict`, an unparseable date fails the job."""
    dates = raw_orders.selectExpr("row_no", "order_date AS raw_text").distinct()
    return dates.withColumn("order_date", parse_date("raw_text", strict)).withColumn(
        "order_year", year("order_date")
    )


def classify_date_formats(df: DataFrame, column: str) -> DataFrame:
    """Classify each distinct date string by the parser that accepts it: `standard`, `fallback` or `none`."""
    value_counts = (
        df.groupBy(col(column).alias("raw_text"))
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    parsed = value_counts.withColumn("standard", parse_date("raw_text"))
    parsed = parsed.withColumn(
        "parsed_date", coalesce("standard", parse_hand_typed_date("raw_text"))
    )
    method = (
        when(isnotnull("standard"), "standard")
        .when(isnotnull("parsed_date"), "fallback")
        .otherwise("none")
    )
    return parsed.select("raw_text", "row_count", "parsed_date", method.alias("method"))


def find_ambiguous_dates(raw_orders: DataFrame) -> DataFrame:
    """Find order dates with ambiguous day and month, flagging those where day-first is closer to the landing date."""
    # This cheap check on the first two numbers filters out most dates before shuffling and parsing.
    may_be_ambiguous = col("order_date").rlike(
        r"\A *0?([1-9]|1[0-2])[-/]0?(?!\1[-/])([1-9]|1[0-2])[-/]"
    )
    landing_date = to_utc_date("landed_at").alias("landed")
    candidates = (
        raw_orders.where(may_be_ambiguous)
        .select("row_no", "order_date", landing_date)
        .distinct()
    )
    parsed = candidates.withColumns(
        {
            "month_first": parse_date("order_date"),
            "day_first": parse_day_first("order_date"),
        }
    )
    return parsed.where("day_first IS NOT NULL").selectExpr(
        "row_no",
        "order_date AS raw_text",
        "month_first",
        "day_first",
        "abs(datediff(day_first, landed)) < abs(datediff(month_first, landed)) AS likely_swapped",
    )


def suggest_name_repairs(raw_customers: DataFrame, is_valid_name: Column) -> DataFrame:
    """For each row with an invalid name, suggest a replacement containing only letters and single spaces."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    rejected = raw_customers.where(isnotnull("customer_name") & ~is_valid_name)
    invalid_names = rejected.select("row_no", "customer_id", "customer_name").distinct()
    return invalid_names.withColumn(
        "repaired_name", keep_letters_and_spaces(normalize_nfc("customer_name"))
    )
