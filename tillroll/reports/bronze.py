"""Column profiling reports for bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    create_map,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from tillroll.functions.text import as_column, quoted
from tillroll.operators.conform import own_name
from tillroll.plans.bronze import get_data_columns
from tillroll.sources.records import FILE_ID, RECORD_NO
from tillroll.sources.spec import Source


def column_fill(bronze: DataFrame, source: Source) -> DataFrame:
    """Return each column's non-null count and its position in the expected schema (null if unexpected)."""
    columns = get_data_columns(bronze)
    non_null_counts = array(*(count(quoted(name)) for name in columns))
    totals = bronze.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
    return totals.select(
        "row_count", posexplode("filled").alias("place", "filled_count")
    ).select(
        get(lit([own_name(bronze.schema[name]) for name in columns]), "place").alias(
            "column_name"
        ),
        when(F.col("place") < len(source.columns), F.col("place") + 1).alias(
            "expected_position"
        ),
        "row_count",
        "filled_count",
    )


def extra_values(bronze: DataFrame, source: Source) -> DataFrame:
    """Return each non-null value in an unexpected column as a string, with its file id and record number."""
    extra_fields = [
        bronze.schema[name] for name in get_data_columns(bronze)[len(source.columns) :]
    ]
    entries = (
        col
        for field in extra_fields
        for col in (lit(own_name(field)), as_column(field.name).cast("string"))
    )
    cells = explode(create_map(*entries).cast("map<string,string>")).alias(
        "column_name", "value_text"
    )
    unpivoted = bronze.select(
        F.col(FILE_ID).alias("file_id"), F.col(RECORD_NO).alias("record_no"), cells
    )
    return unpivoted.filter("value_text IS NOT NULL")
