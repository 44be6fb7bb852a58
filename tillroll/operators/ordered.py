"""Skew-tolerant running totals, lag/lead lookups and as-of joins.

A standard window processes each group in a single task. These operators first split the sort order into ranges of
similar size, called slices. Windows run within each slice, and the few groups that span multiple slices get their
carryover values from a small per-slice summary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.operators.cuts import bucket_index, sample_cut_points

# Bounds the size of the sample, the cut point list and the broadcast summary, which has at most two rows per cut point.
MAX_SLICES = 16_384


@dataclass(frozen=True)
class Slices:
    """Range boundaries for rows sorted by `key`, then ascending `order`. Without a key, all rows form one group."""

    key: str | None
    order: tuple[str, ...]
    cuts: list[dict]
    cut_type: StructType

    @classmethod
    def of(cls, df: DataFrame, key: str | None, order_by: Sequence[str]) -> "Slices":
        """Sample cut points from `df`, which may be a cheaper proxy for the DataFrame that will be windowed."""
        columns = [key, *order_by] if key else list(order_by)
        sort_keys_df = df.select(*columns)
        num_slices = min(
            MAX_SLICES,
            4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        (cuts,) = sample_cut_points(
            sort_keys_df, [struct(*columns)], num_slices, sort_keys_df.count()
        )
        return cls(key, tuple(order_by), cuts, sort_keys_df.schema)

    @property
    def keys(self) -> list[str]:
        return [self.key] if self.key else []

    def number(self) -> Column:
        """Return the row's slice index, which is non-decreasing in sort order."""
        return bucket_index(struct(*self.cut_type.names), self.cuts, self.cut_type)

    def may_straddle(self) -> Column:
        """Return whether the row's group may span multiple slices, i.e. its key is null or appears in a cut point."""
        if self.key is None:
            return lit(True)
        boundary_keys = sorted(
            {cut[self.key] for cut in self.cuts if cut.get(self.key) is not None}
        )
        return col(self.key).isin(boundary_keys) | isnull(self.key)


def with_window_columns(
    df: DataFrame,
    slices: Slices,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns computed over each ordered group. Each mapping is from output column to source column.

    `sums` are running totals including the current row; their source columns must not contain nulls. `previous` and
    `following` are the nearest non-null values strictly before and after the current row.
    """
    sums = sums or {}
    previous = previous or {}
    following = following or {}
    sliced_df = df.withColumn("_slice", when(slices.may_straddle(), slices.number()))
    carryover_df = _compute_slice_carryover(
        sliced_df, slices, sums, previous, following
    )
    join_key = when(isnotnull("_slice"), struct(*slices.keys, "_slice"))

    preceding_window, following_window = _preceding_and_following_windows(
        [*slices.keys, "_slice"], slices.order
    )
    window_cols = {}
    for name, source_col in sums.items():
        running_total = F.sum(source_col).over(
            preceding_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        window_cols[name] = running_total + coalesce(f"_carried.{name}", lit(0))
    for window, column_mapping in (
        (preceding_window, previous),
        (following_window, following),
    ):
        for name, source_col in column_mapping.items():
            window_cols[name] = coalesce(
                last(source_col, ignorenulls=True).over(window), f"_carried.{name}"
            )
    joined_df = sliced_df.join(
        broadcast(carryover_df), join_key == col("_piece"), "left"
    )
    return joined_df.withColumns(window_cols).drop("_slice", "_piece", "_carried")


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, key: str, on: str, tiebreak: str
) -> DataFrame:
    """Match each distinct left row to the nearest right rows with the same key, without a many-to-many join.

    The `earlier` struct is the right row with the greatest `on` at or below the left row's. Ties resolve to the lowest
    `tiebreak`, an integer column present on both sides. The `later` struct is the first right row with a greater `on`.
    Either is null if no such row exists, and null keys never match. Spark prunes either struct if it is unused.
    """

    def build_timeline(probe_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        lookup_df = lookup_df.dropna(subset=[key, on])
        return probe_df.selectExpr(
            key, on, "1 AS _side", f"{tiebreak} AS _tie", "struct(*) AS _left"
        ).unionByName(
            lookup_df.selectExpr(
                key, on, "0 AS _side", f"~{tiebreak} AS _tie", "struct(*) AS _right"
            ),
            allowMissingColumns=True,
        )

    slices = Slices.of(build_timeline(left_df, right_df), key, [on, "_side", "_tie"])
    timeline_df = build_timeline(left_df.distinct(), right_df.distinct())
    windowed_df = with_window_columns(
        timeline_df,
        slices,
        previous={"earlier": "_right"},
        following={"later": "_right"},
    )
    return windowed_df.filter("_side = 1").select("_left.*", "earlier", "later")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    slices: Slices,
    sums: Mapping[str, str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute the values carried into each slice from its group's other slices, windowing over one row per slice."""

    def sort_key_if_not_null(source_col: str) -> Column:
        return when(isnotnull(source_col), struct(*slices.order))

    slice_groups = sliced_df.filter(slices.may_straddle()).groupBy(
        *slices.keys, "_slice"
    )
    summary_df = slice_groups.agg(
        *(F.sum(source_col).alias(name) for name, source_col in sums.items()),
        *(
            max_by(source_col, sort_key_if_not_null(source_col)).alias(name)
            for name, source_col in previous.items()
        ),
        *(
            min_by(source_col, sort_key_if_not_null(source_col)).alias(name)
            for name, source_col in following.items()
        ),
    )
    preceding_window, following_window = _preceding_and_following_windows(
        slices.keys, ["_slice"]
    )
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ),
        *(
            last(name, ignorenulls=True).over(following_window).alias(name)
            for name in following
        ),
    )
    return summary_df.select(
        struct(*slices.keys, "_slice").alias("_piece"), carryover.alias("_carried")
    )


def _preceding_and_following_windows(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over the rows strictly before and strictly after the current row.

    The second window reverses the sort order because an unbounded following frame takes quadratic time.
    """
    base_window = Window.partitionBy(*partition_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return base_window.orderBy(*order_by), base_window.orderBy(*map(desc, order_by))
