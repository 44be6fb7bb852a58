"""Data quality checks on each layer's stored tables. A refresh runs them before starting the next layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
)

from tillroll.operators.conform import clean_name, lowercase_column_names
from tillroll.plans.gold import GRAIN
from tillroll.plans.silver import ENRICHED_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.spec import Source
from tillroll.storage.table import Table


class CheckFailed(RuntimeError):
    """Raised when a stored table fails a data quality check."""


def check_bronze(table: Table, source: Source, id_column: str) -> None:
    """Check that the expected columns come first and that a non-empty table has at least one non-null id.

    Without any ids, cleansing would empty all downstream tables.
    """
    df = table.read()
    _require_columns(table, df, [clean_name(name) for name in source.columns])
    row_with_id = (
        lowercase_column_names(df)
        .select(id_column)
        .filter(isnotnull(id_column))
        .first()
    )
    if row_with_id is None and (row_count := df.count()):
        raise CheckFailed(
            f"None of the {row_count} records in {table.name} has a value for {id_column}"
        )


def check_dimension(table: Table, key: str) -> None:
    """Check that every row has a unique, non-null key."""
    row_count, key_count = table.read().agg(count("*"), count_distinct(key)).first()
    if row_count != key_count:
        raise CheckFailed(
            f"{table.name} has {row_count} rows for {key_count} values of {key}"
        )


def check_enriched(table: Table, key_columns: Sequence[str]) -> None:
    """Check that the joins did not duplicate any order and that every order is in the correct year partition."""
    enriched = table.read()
    _require_columns(table, enriched, ENRICHED_COLUMNS)
    has_key_columns = key_columns and set(key_columns) <= set(ENRICHED_COLUMNS)
    row_count, order_count, wrong_year_count = enriched.agg(
        count("*"),
        count_distinct(struct(*key_columns)) if has_key_columns else count("*"),
        count_if(expr("NOT year(order_date) <=> order_year")),
    ).first()
    if row_count != order_count or wrong_year_count:
        raise CheckFailed(
            f"{table.name} has {row_count - order_count} repeated orders and {wrong_year_count} in the wrong year"
        )


def check_snapshot(table: Table, enriched: Table) -> None:
    """Check that each group appears once and that total profit reconciles exactly with the enriched orders."""
    aggregates = [
        table.read().agg(
            count("*"), count_distinct(struct(*GRAIN)), F.sum("total_profit")
        ),
        enriched.read().agg(F.sum("profit")),
    ]
    (row_count, group_count, total), (expected,) = run_concurrently(
        table.spark, lambda df: df.first(), aggregates
    )
    if row_count != group_count or total != expected:
        raise CheckFailed(
            f"{table.name} has {row_count - group_count} repeated groups and a profit of {total}, not {expected}"
        )


def _require_columns(table: Table, df: DataFrame, expected: list[str]) -> None:
    if df.columns[: len(expected)] != expected:
        raise CheckFailed(
            f"{table.name} has the columns {df.columns}, which should start with {expected}"
        )
