"""Deduplicated views of the raw feeds for order-line processing, since silver keeps only one line per order."""

from pyspark.sql import DataFrame

from tillroll.functions.text import is_non_empty
from tillroll.operators.dedup import keep_first, keep_last


def get_latest_lines(order_rows: DataFrame, *columns: str) -> DataFrame:
    """Return `row_id` and `columns` from the latest row of each order line. Sellers correct a line by resending it."""
    valid_df = order_rows.filter("row_id IS NOT NULL").select(
        *dict.fromkeys(["row_id", "row_no", *columns])
    )
    return keep_last(valid_df, ["row_id"], ["row_no"]).select("row_id", *columns)


def get_first_records(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `key` and `columns` from the first row for each non-empty key, without validating other columns."""
    valid_df = df.filter(is_non_empty(key)).select(
        *dict.fromkeys([key, "row_no", *columns])
    )
    return keep_first(valid_df, [key], ["row_no"]).select(key, *columns)
