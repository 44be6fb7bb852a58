"""Join facts to dimensions of any size, handling skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from tillroll.functions.text import quoted
from tillroll.storage.scratch import has_wide_transformation, materialize

# Keys with more fact rows than this are salted across multiple tasks.
ROWS_PER_SALT = 10_000
# Maximum hot keys to broadcast per dimension. Any other key holds under 0.01% of the fact rows and is not salted.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 16_384


def join_dimensions(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` to each of `dimensions`, a mapping from join key to DataFrame. Null keys never match.

    Each dimension must have one row per key, and `how` must be `inner` or `left`. A dimension is broadcast only if its
    estimated size is within `spark.sql.autoBroadcastJoinThreshold`. If both sides exceed the threshold, they are
    shuffled and hot keys are salted so that none is handled by a single task. Detecting hot keys takes an extra pass,
    so `fact_df` is materialized first if its plan contains a shuffle.

    Large dimensions whose plans contain a shuffle are also materialized: their size estimates reflect their inputs,
    and their actual size may allow a broadcast join. Left joins are reordered to minimise shuffled bytes. Inner joins
    also filter rows, so they run in the given order.

    With a single dimension, pass precomputed `key_counts` (one row per key, with its fact row count in `_rows`) to
    skip the extra pass. The counts only affect how work is distributed.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    if key_counts is not None and len(dimensions) != 1:
        raise ValueError("Key counts are for a lookup in one dimension")
    large_dim_keys = [
        key for key, dim_df in dimensions.items() if not _is_broadcastable(dim_df)
    ]
    may_shuffle = large_dim_keys and not _is_broadcastable(fact_df)
    if may_shuffle:
        materialized_dims = {
            key: materialize(dimensions[key])
            for key in large_dim_keys
            if has_wide_transformation(dimensions[key])
        }
        dimensions = {**dimensions, **materialized_dims}
        large_dim_keys = [
            key for key in large_dim_keys if not _is_broadcastable(dimensions[key])
        ]
    needs_salting = may_shuffle and large_dim_keys
    joined_df = fact_df = (
        materialize(fact_df)
        if needs_salting and has_wide_transformation(fact_df)
        else fact_df
    )
    join_order = (
        _plan_join_order(dimensions, large_dim_keys)
        if needs_salting and how == "left"
        else list(dimensions)
    )
    hot_keys_df = (
        _find_hot_keys(fact_df, large_dim_keys, rows_per_salt, key_counts)
        if needs_salting
        else None
    )
    for key in join_order:
        dim_df = dimensions[key]
        if key not in large_dim_keys:
            joined_df = joined_df.join(broadcast(dim_df), key, how)
        elif needs_salting:
            joined_df = _salted_join(joined_df, dim_df, key, how, hot_keys_df)
        else:
            joined_df = joined_df.join(
                prefilter_by_keys(dim_df, fact_df, [key]) if how == "left" else dim_df,
                key,
                how,
            )
    return (
        joined_df
        if join_order == list(dimensions)
        else joined_df.selectExpr(
            *map(quoted, _get_output_columns(fact_df, dimensions))
        )
    )


def prefilter_by_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `existing_df` to `incoming_df` if only the latter is broadcastable; otherwise return `existing_df`.

    An outer or anti join cannot broadcast its preserved side. Prefiltering the other side avoids shuffling a large
    table to join a small batch.
    """
    if _is_broadcastable(existing_df) or not _is_broadcastable(incoming_df):
        return existing_df
    return existing_df.join(*_prepare_null_safe_join(incoming_df, keys), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _plan_join_order(
    dimensions: Mapping[str, DataFrame], large_dim_keys: Sequence[str]
) -> list[str]:
    """Order the join keys: large dimensions by ascending row width, then broadcast dimensions.

    Columns added by a join increase the size of every subsequent shuffle.
    """
    if len(large_dim_keys) > 1:
        large_dim_keys = sorted(
            large_dim_keys,
            key=lambda key: _estimate_size_bytes(dimensions[key])
            / max(1, dimensions[key].count()),
        )
    return [*large_dim_keys, *(key for key in dimensions if key not in large_dim_keys)]


def _get_output_columns(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> list[str]:
    """Return the column order produced by joining the dimensions in the given order."""
    columns = fact_df.columns
    for key, dim_df in dimensions.items():
        columns = [key, *(name for name in [*columns, *dim_df.columns] if name != key)]
    return columns


def _prepare_null_safe_join(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    aliased_keys_df = rows.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return aliased_keys_df, reduce(
        and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)
    )


def _find_hot_keys(
    fact_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    key_counts: DataFrame | None,
) -> DataFrame:
    """Return the `_tag` hash and salt count of the most frequent values in the `keys` columns.

    All columns are counted in one pass and all joins share one broadcast. Counts are exact, so both join sides agree.
    """
    is_hot = col("_rows") > rows_per_salt
    weighted_df = (
        fact_df.withColumn("_rows", lit(1))
        if key_counts is None
        else key_counts.filter(is_hot)
    )
    hashed_df = weighted_df.select(
        explode(array(*map(_tag, keys))).alias("_hot_key"), "_rows"
    )
    counts_df = (
        hashed_df.groupBy("_hot_key").agg(F.sum("_rows").alias("_rows")).filter(is_hot)
    )
    num_salts = least(ceil(col("_rows") / rows_per_salt), lit(MAX_SALTS)).cast("int")
    hot_keys_df = counts_df.orderBy(desc("_rows"), "_hot_key").limit(
        MAX_HOT_KEYS * len(keys)
    )
    return broadcast(hot_keys_df.select("_hot_key", num_salts.alias("_salts")))


def _tag(key: str) -> Column:
    """Hash a key value with its column name. Colliding keys share a salt count but never match in the join."""
    return F.hash(lit(key), key)


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Join with each hot key's fact rows distributed across its salts and its dimension row replicated to each salt.

    The salt is derived from the input partition ID. This also splits identical rows and is independent of row order,
    so task retries partition rows deterministically. The salt is added to the key's hash, which lets the join sort
    on a single integer rather than on IDs with a common prefix.
    """
    is_hot = _tag(key) == col("_hot_key")
    num_salts = coalesce("_salts", lit(1))
    salted_fact_df = fact_df.withColumn("_salt", spark_partition_id()).join(
        hot_keys_df, is_hot, "left"
    )
    replicated_dim_df = dim_df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    left_df, right_df = (
        df.withColumn(
            "_salt", F.hash(key).cast("bigint") + col("_salt") % num_salts
        ).drop("_hot_key", "_salts")
        for df in (salted_fact_df, replicated_dim_df)
    )
    return left_df.join(right_df, ["_salt", key], how).drop("_salt")
