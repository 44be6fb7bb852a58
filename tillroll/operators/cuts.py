"""Approximate quantile cut points that split a column into buckets with similar row counts.

Cut points come from a bounded sample. They only affect how work is distributed, never the results.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType

_SAMPLE_PER_RANGE = 20


def sample_cut_points(
    df: DataFrame, columns: Sequence[Column | str], num_buckets: int, row_count: int
) -> list[list]:
    """Return about `num_buckets` ascending cut points for each of `columns`, as JSON values."""
    fraction = min(1.0, num_buckets * _SAMPLE_PER_RANGE / max(row_count, 1))
    stride = max(1, round(fraction * row_count / num_buckets))
    sorted_samples = (sort_array(collect_list(column)) for column in columns)
    cut_exprs = (
        to_json(F.filter(sample, lambda _, index: index % stride == stride - 1))
        for sample in sorted_samples
    )
    return [
        json.loads(cuts_json)
        for cuts_json in df.sample(fraction=fraction, seed=0).agg(*cut_exprs).first()
    ]


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build a constant array from a single JSON literal to avoid one expression per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def bucket_index(value: Column, cuts: Sequence, element_type: DataType) -> Column:
    """Count the ascending `cuts` that are less than `value` using binary search. Return 0 for null."""
    cuts_array = literal_array(cuts, element_type)
    return aggregate(
        lit(_binary_search_steps(cuts)),
        lit(0),
        lambda index, step: _advance_search(index, step, cuts_array, value),
    )


def with_bucket_index(
    df: DataFrame, output_col: str, input_col: str, cuts: Sequence
) -> DataFrame:
    """Add the `bucket_index` of `input_col` as `output_col`.

    Each search step is a separate projection because Spark generates code for projections but not for lambdas.
    """
    cuts_array = literal_array(cuts, df.schema[input_col].dataType)
    value = col(input_col)
    index = lit(0)
    for step in _binary_search_steps(cuts):
        df = df.withColumn(output_col, _advance_search(index, step, cuts_array, value))
        index = col(output_col)
    return df


def _binary_search_steps(cuts: Sequence) -> list[int]:
    return [1 << bit for bit in reversed(range(max(1, len(cuts).bit_length())))]


def _advance_search(
    index: Column, step: Column | int, cuts_array: Column, value: Column
) -> Column:
    next_index = index + step
    return when(try_element_at(cuts_array, next_index) < value, next_index).otherwise(
        index
    )
