"""Represent monetary amounts as decimals, so totals are independent of row order and partitioning.

Spark casts a double using its shortest decimal representation, so 1.005 is an exact tie and rounds to 1.01.
Each amount must be below 1e26. Larger values fail the job rather than lose precision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DecimalType

from tillroll.functions.text import as_column, quoted

TOTAL_TYPE = "decimal(38,2)"


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return as_column(amount).cast("decimal(28,2)")


def to_precise_decimal(amount: Column | str) -> Column:
    """Cast an amount to 12 decimal places, for sums that must preserve fractions of a cent."""
    return as_column(amount).cast("decimal(38,12)")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output. Apply only after all aggregation is done."""
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS DOUBLE) AS {name}"
                if isinstance(field.dataType, DecimalType)
                else name
            )
            for name, field in zip(map(quoted, df.columns), df.schema)
        )
    )
