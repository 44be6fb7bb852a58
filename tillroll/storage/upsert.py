"""Merge rows into a stored table by key (a type 1 slowly changing dimension)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when

from tillroll.functions.text import quoted
from tillroll.operators.dedup import require_unique
from tillroll.operators.joins import prefilter_by_keys
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table

UpdateCondition = Callable[[Column, Column], Column]


def differs(new: Column, old: Column) -> Column:
    """Return whether two row structs differ in any field. Null fields compare as equal."""
    return new != old


def upsert(
    table: Table,
    source_df: DataFrame,
    key: str,
    replaces: UpdateCondition = differs,
    check_key: bool = True,
) -> DataFrame:
    """Insert source rows with new keys and update rows with matching keys, leaving all other rows unchanged.

    `replaces` is the update condition and receives the source and target rows as structs. An update overwrites the
    entire row, including with nulls. The first upsert creates the table, and new source columns extend its schema.
    Only partitions that gain or lose a row are rewritten, and none are if no row changes, so upserts are idempotent.
    A table with `cluster_by` is compacted and clustered afterwards if needed.

    A source with null or duplicate keys is rejected; disable `check_key` only if it was just grouped by that key.
    Any failure leaves the table unchanged.

    Returns each source key with its `action`: `inserted`, `updated` or `unchanged`.
    """
    if not table.exists():
        if check_key:
            source_df = materialize(source_df)
            require_unique(source_df, key, f"The source of {table.name}")
        table.overwrite(source_df)
        return table.read().select(key, lit("inserted").alias("action"))

    target_df = table.read()
    if missing_columns := set(target_df.dtypes) - set(source_df.dtypes):
        raise ValueError(
            f"The source lacks these columns of {table.name}: {sorted(missing_columns)}"
        )
    classified_df = materialize(
        _classify_changes(
            source_df,
            prefilter_by_keys(target_df, source_df, [key]),
            key,
            replaces,
            table.partition_by,
        )
    )
    if check_key:
        require_unique(classified_df, key, f"The source of {table.name}")
    changed_df = classified_df.filter("_action != 'unchanged'")
    if affected_partitions := {
        row[0] for row in changed_df.select(explode("_partitions")).distinct().collect()
    }:
        upserts_df = changed_df.drop("_action", "_partitions")
        retained_df = table.read(affected_partitions).join(upserts_df, key, "left_anti")
        table.append(
            upserts_df.unionByName(retained_df, allowMissingColumns=True),
            replacing=affected_partitions,
        )
    else:
        table.register()
    if not table.is_clustered():
        table.optimize()
    return classified_df.select(key, col("_action").alias("action"))


def with_actions(table: Table, actions_df: DataFrame, key: str) -> DataFrame:
    """Join the table's rows to their upsert actions, using `kept` for rows absent from the source."""
    return table.read().join(actions_df, key, "left").fillna({"action": "kept"})


def _classify_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    replaces: UpdateCondition,
    partition_by: str | None,
) -> DataFrame:
    """Label each source row with its upsert action and its new and previous partitions."""
    old_exprs = {
        name: quoted(f"_old_{name}") if name in target_df.columns else "NULL"
        for name in source_df.columns
    }
    new = struct(*map(quoted, source_df.columns))
    old = struct(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in old_exprs.items())
    )
    is_new = isnull(old_exprs[key])
    action = (
        when(is_new, "inserted")
        .when(replaces(new, old), "updated")
        .otherwise("unchanged")
    )
    if partition_by:
        partitions = array(
            partition_by, when(is_new, new[partition_by]).otherwise(old[partition_by])
        )
    else:
        partitions = array(lit(None).cast("int"))
    prefixed_df = target_df.toDF(*(f"_old_{name}" for name in target_df.columns))
    joined_df = source_df.join(prefixed_df, col(key) == col(old_exprs[key]), "left")
    return joined_df.select(
        *map(quoted, source_df.columns),
        action.alias("_action"),
        partitions.alias("_partitions"),
    )
