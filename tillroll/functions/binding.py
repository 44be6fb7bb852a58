"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often it is used, even inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]
