"""Deduplicate rows by key.

Rows are selected with an aggregate, so partial aggregation reduces even a heavily skewed key to one row per task
before the shuffle. All columns of the selected rows are shuffled, so select only the required columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from tillroll.functions.text import as_column, quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Null keys are treated as equal.

    Without `order_by`, rows are ordered by their non-key columns, so the result is still deterministic.
    """
    return _deduplicate(min_by, df, keys, order_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`."""
    return _deduplicate(max_by, df, keys, order_by)


def require_unique(df: DataFrame, key: str, label: str) -> None:
    """Raise `ValueError` unless `key` is a valid primary key of `df`: non-null and unique."""
    key_counts_df = df.groupBy(as_column(key).alias("key")).count()
    violations = (
        key_counts_df.filter("key IS NULL OR count > 1")
        .agg(count("*"), F.min("key"))
        .first()
    )
    if violations[0]:
        raise ValueError(
            f"{label} has {violations[0]} null or repeated values of {key}, such as {violations[1]!r}"
        )


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    selected_row = agg_func(
        struct(*map(quoted, value_cols)), struct(*map(quoted, order_by or value_cols))
    )
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(
        selected_row.alias("_survivor")
    )
    return deduplicated_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_survivor.{quoted(name)}"
            for name in df.columns
        )
    )
