"""Build a type 2 slowly changing dimension (SCD2), with a validity period for each row version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillroll.operators.dedup import keep_first
from tillroll.operators.ordered import Slices, with_window_columns


def build_version_history(
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
    tiebreak: str,
) -> DataFrame:
    """Return one row per key and version, with a one-based `version_no`, `tracked_cols`, `valid_from` and `valid_to`.

    A version starts at a key's first record and whenever a tracked value changes. Records with the same key and
    `timestamp_col` are deduplicated, keeping the lowest `tiebreak`. `valid_to` is exclusive, and null for the
    current version.
    """
    df = df.select(key, timestamp_col, tiebreak, struct(*tracked_cols).alias("_values"))
    slices = Slices.of(df, key, [timestamp_col])
    lagged_df = with_window_columns(
        keep_first(df, [key, timestamp_col], [tiebreak]),
        slices,
        previous={"_before": "_values"},
    )
    changes_df = lagged_df.filter("NOT _values <=> _before").withColumn("_one", lit(1))
    versions_df = with_window_columns(
        changes_df,
        slices,
        sums={"version_no": "_one"},
        following={"valid_to": timestamp_col},
    )
    return versions_df.select(
        key,
        col("version_no").cast("int"),
        "_values.*",
        col(timestamp_col).alias("valid_from"),
        "valid_to",
    )
