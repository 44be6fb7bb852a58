"""Quarantine the rows that cleansing rejects, with a reason, so that no row is dropped silently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, when

from tillroll.operators.joins import join_dimensions
from tillroll.operators.rules import Rule, get_key_columns, get_table_rules
from tillroll.plans.warehouse import ID_COLUMNS, Warehouse
from tillroll.storage.scratch import cached
from tillroll.storage.table import Table

_ID_REJECT_REASONS = {"not_null": "null_id", "not_empty": "empty_id"}


def quarantine_feed(
    warehouse: Warehouse, feed: str, df: DataFrame, rules: Sequence[Rule]
) -> tuple[Table, Table]:
    """Write a feed's accepted and rejected rows to separate tables, with all columns, and return both tables.

    Exact duplicates of a rejected row are stored once, with their count in `dropped`. `reason` identifies the first
    failed rule, or is `duplicate` if another row with the same key was kept; `kept_row_no` then identifies that row.
    """
    accepted = warehouse.table(f"accepted_{feed}", f"silver/accepted/{feed}")
    quarantine = warehouse.table(f"quarantine_{feed}", f"silver/quarantine/{feed}")
    with cached(
        _with_reject_reasons(feed, df, get_table_rules(rules, feed))
    ) as classified_df:
        accepted.overwrite(
            classified_df.filter("row_no = kept_row_no").select(*df.columns)
        )
        quarantine.overwrite(classified_df.filter("dropped > 0"))
    return accepted, quarantine


def _with_reject_reasons(feed: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    key_columns = get_key_columns(rules, df)
    if not key_columns:
        raise ValueError(
            f"The rules of {feed} need a dedup_key to tell survivors from duplicates"
        )
    reject_reason = _first_reject_reason(feed, rules)
    valid_key = when(reject_reason.isNull(), struct(*key_columns)).alias("_key")
    first_row_per_key = df.groupBy(valid_key).agg(F.min("row_no").alias("kept_row_no"))
    joined_df = join_dimensions(
        df.select("*", valid_key), {"_key": first_row_per_key}, "left"
    )
    distinct_df = joined_df.groupBy(*df.columns, "kept_row_no").agg(
        count("*").alias("_copies")
    )
    return distinct_df.select(
        *df.columns,
        coalesce(reject_reason, lit("duplicate")).alias("reason"),
        "kept_row_no",
        expr("_copies - int(row_no <=> kept_row_no) AS dropped"),
    )


def _first_reject_reason(feed: str, rules: Sequence[Rule]) -> Column:
    """Return the reject reason for the first filter that a row fails, or null if it passes them all.

    The reason is `null_id`, `empty_id`, or `bad_` plus the column name without the feed's prefix, e.g. `bad_name`.
    """
    id_column = ID_COLUMNS[feed]
    reason_exprs = [lit(None).cast("string")]
    for rule in rules:
        if not rule.is_key:
            default_reason = "bad_" + rule.column.lower().removeprefix(
                id_column.removesuffix("id")
            )
            reason = (
                _ID_REJECT_REASONS.get(rule.text, default_reason)
                if rule.column.lower() == id_column
                else default_reason
            )
            reason_exprs.append(when(~rule.passes(), reason))
    return coalesce(*reason_exprs)
