"""Cluster rows before writing so that file-level min/max statistics enable data skipping."""

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.text import as_column
from tillroll.operators.cuts import literal_array, sample_cut_points, with_bucket_index

ROWS_PER_FILE = 4_000_000
# Approximate memory budget per write task, which must sort all of its rows before writing any.
SORT_BYTES = 256 << 20

# Range partitions are based on a sample and vary in size. Targeting below the limit keeps most of them to one file.
_FILL_FACTOR = 0.8
# A table too small to fill this many files is still written by up to this many tasks, if each gets enough rows.
_MIN_WRITERS = 8
_MIN_ROWS_PER_WRITER = 25_000
_RANK_BITS = 10
# Per-row memory overhead of a sort, excluding column values.
_ROW_OVERHEAD_BYTES = 48


def cluster_rows(
    rows: DataFrame,
    columns: Sequence[str],
    partition_by: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Range-partition `rows` into sorted partitions of slightly under `rows_per_file` rows, using one shuffle.

    Within each `partition_by` value, one clustering column gives disjoint key ranges, several give a Z-order, and none
    only compacts. A value with too many rows for one file spans several. Partitions are made smaller if they would
    exceed `SORT_BYTES`. `rows` is read more than once, so it should be materialized or cached.
    """
    row_count, sort_capacity = estimate_sort_capacity(rows)
    num_files = math.ceil(
        max(row_count / rows_per_file / _FILL_FACTOR, row_count / sort_capacity)
    )
    num_partitions = max(
        1, num_files, min(_MIN_WRITERS, row_count // _MIN_ROWS_PER_WRITER)
    )
    sort_cols = [partition_by] if partition_by else []
    if len(columns) > 1:
        rows = _with_z_value(rows, columns, row_count)
        sort_cols.append("_z")
    sort_cols += columns
    partitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_cols, "_origin")
    return (
        partitioned_df.sortWithinPartitions(*sort_cols) if sort_cols else partitioned_df
    ).drop("_origin", "_z")


def estimate_sort_capacity(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the number of average-sized rows that fit in `SORT_BYTES`."""
    row_count, *avg_widths = rows.agg(
        count("*"), *(avg(_estimate_value_bytes(field)) for field in rows.schema)
    ).first()
    return row_count, max(
        1,
        int(
            SORT_BYTES / (_ROW_OVERHEAD_BYTES + sum(width or 0 for width in avg_widths))
        ),
    )


def _estimate_value_bytes(field: StructField) -> Column:
    """Estimate a value's uncompressed size in bytes. Nested values are measured by their string representation."""
    value = as_column(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = value.cast("string")
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(24 if isinstance(field.dataType, DecimalType) else 8)
    return coalesce(octet_length(value), lit(0)) + 12


def _with_z_value(rows: DataFrame, columns: Sequence[str], row_count: int) -> DataFrame:
    """Add the Z-order value `_z` by interleaving the bits of the row's rank in each column.

    Ranks are scaled percentile ranks, so low- and high-cardinality columns have the same range and weight.
    Unlike hashes, ranks preserve locality.
    """
    bits_per_column = min(_RANK_BITS, 62 // len(columns))
    z_value = lit(0)
    for column_index, (name, cuts) in enumerate(
        zip(columns, sample_cut_points(rows, columns, 1 << bits_per_column, row_count))
    ):
        distinct_cuts, ranks = _compute_midpoint_ranks(cuts, 1 << bits_per_column)
        z_codes = [
            _spread_bits(rank, len(columns)) << (len(columns) - 1 - column_index)
            for rank in ranks
        ]
        z_code = get(literal_array(z_codes, LongType()), col("_place"))
        rows = with_bucket_index(rows, "_place", name, distinct_cuts).withColumn(
            "_z", z_value + z_code
        )
        z_value = col("_z")
    return rows.drop("_place")


def _compute_midpoint_ranks(cuts: Sequence, scale: int) -> tuple[list, list[int]]:
    """Return the distinct cut points and their midpoint ranks, plus a final rank for values above the last cut."""
    distinct_cuts, ranks, offset = [], [], 0
    for value, run in groupby(cuts):
        run_length = len(list(run))
        distinct_cuts.append(value)
        ranks.append(int((offset + run_length / 2) / len(cuts) * scale))
        offset += run_length
    return distinct_cuts, [*ranks, scale - 1]


def _spread_bits(rank: int, stride: int) -> int:
    """Move bit `i` of `rank` to position `i * stride`."""
    return int(("0" * (stride - 1)).join(f"{rank:b}"), 2)
