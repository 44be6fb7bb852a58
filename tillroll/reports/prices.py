"""Validation of charged amounts against list prices."""

import decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    expr,
    least,
    lit,
)

from tillroll.functions.text import is_non_empty
from tillroll.operators.joins import join_dimensions
from tillroll.operators.ordered import as_of_join
from tillroll.plans.lines import get_latest_lines
from tillroll.storage.scratch import materialize

TOLERANCE = 0.01


def find_price_mismatches(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return order lines whose amount matches none of their product's list prices, with the nearest list price.

    To avoid joining lines to every price of a product, the minimum and maximum prices first rule out nearly all
    lines. The rest look up the two list prices on either side of their implied unit price.
    """
    products = raw_products.filter(is_non_empty("product_id"))
    prices = products.selectExpr(
        "product_id", "price_per_product AS unit_price"
    ).dropna()
    lines = get_latest_lines(
        raw_orders, "product_id", "price", "quantity", "discount"
    ).dropna()
    joined = as_of_join(
        materialize(_find_mismatch_candidates(lines, prices)),
        prices.withColumn("row_id", lit(0)),
        key="product_id",
        on="unit_price",
        tiebreak="row_id",
    )
    adjacent_prices = array_compact(array("earlier.unit_price", "later.unit_price"))
    checked = joined.withColumn("nearest", _nearest_mismatch(adjacent_prices))
    return checked.filter("nearest IS NOT NULL").select(
        "row_id", "product_id", "price", "nearest.*"
    )


def _find_mismatch_candidates(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return lines that do not clearly match the minimum or maximum list price, with their implied `unit_price`."""
    bounds = prices.groupBy("product_id").agg(
        F.min("unit_price").alias("low"), F.max("unit_price").alias("high")
    )
    is_candidate = (
        least(*(_price_gap_upper_bound(col(bound)) for bound in ("low", "high")))
        > 0.9 * TOLERANCE
    )
    # With zero quantity or a 100% discount, all list prices are equally far off, so report the lowest.
    unit_price = coalesce(expr("try_divide(price, quantity * (1 - discount))"), "low")
    candidates = join_dimensions(lines, {"product_id": bounds}).filter(is_candidate)
    return candidates.select(*lines.columns, unit_price.alias("unit_price"))


def _price_gap_upper_bound(list_price: Column) -> Column:
    """Return the price gap in doubles plus the worst-case rounding error, which is enough to rule out most lines."""
    undiscounted = list_price * col("quantity")
    magnitude = F.abs("price") + F.abs(undiscounted) * (1 + F.abs("discount"))
    return (
        F.abs(undiscounted * (1 - col("discount")) - col("price")) + magnitude * 1e-14
    )


def _nearest_mismatch(list_prices: Column) -> Column:
    """Return the nearest `list_price` and its `expected_price`, or null if the charged amount is within tolerance.

    Uses Python decimals because multiplying two doubles and a quantity can exceed Spark's 38-digit precision.
    """

    def to_decimal(number: float) -> decimal.Decimal:
        return decimal.Decimal(repr(number))

    def check_price(
        candidates: list[float], price: float, quantity: int, discount: float
    ) -> tuple[float, float] | None:
        units = quantity * (1 - to_decimal(discount))
        gap, nearest = min(
            (abs(to_decimal(candidate) * units - to_decimal(price)), candidate)
            for candidate in candidates
        )
        return (
            (nearest, float(to_decimal(nearest) * units) + 0.0)
            if gap > to_decimal(TOLERANCE)
            else None
        )

    @arrow_udf("list_price double, expected_price double")
    def check_price_batch(*columns: pa.Array) -> pa.Array:
        with decimal.localcontext(prec=decimal.MAX_PREC):
            results = list(
                map(check_price, *(column.to_pylist() for column in columns))
            )
        return pa.array(
            results,
            pa.struct({"list_price": pa.float64(), "expected_price": pa.float64()}),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it for both the filter and the projection.
    return check_price_batch.asNondeterministic()(
        list_prices, "price", "quantity", "discount"
    )
