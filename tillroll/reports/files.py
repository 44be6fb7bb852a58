"""Pre-ingestion reports on delivered files. An `archive` is a DataFrame with `file_id` and `content` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    when,
)

from tillroll.functions.text import is_number, parse_whole_number
from tillroll.operators.joins import join_dimensions
from tillroll.sources.archive import decode_archive
from tillroll.sources.records import RECORD_NO, filter_records
from tillroll.sources.spec import Source
from tillroll.storage.scratch import materialize

# Bit flags for value types. A column's type is inferred from the bitwise OR of its values' flags.
_BOOLEAN, _WHOLE, _FRACTIONAL, _TEXT = 1, 2, 4, 8


def audit(archive: DataFrame, source: Source) -> DataFrame:
    """Report each file's size, `status` (`ok`, `empty`, `damaged`), record count and any earlier file it duplicates."""
    hashes = archive.selectExpr(
        "file_id",
        "bigint(octet_length(content)) AS byte_count",
        "sha2(content, 256) AS sha",
    )
    originals = hashes.groupBy("sha").agg(F.min("file_id").alias("original"))
    records_by_file = decode_archive(
        archive.select("file_id", "content"), source
    ).groupBy("file_id")
    file_stats = records_by_file.agg(
        count(RECORD_NO).alias("record_count"), F.max("_damaged").alias("damaged")
    )
    joined = join_dimensions(hashes, {"sha": originals}).join(file_stats, "file_id")
    return joined.selectExpr(
        "file_id",
        "byte_count",
        "CASE WHEN damaged THEN 'damaged' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status",
        "record_count",
        "nullif(original, file_id) AS copy_of",
    )


def schema_drift(archive: DataFrame, source: Source) -> DataFrame:
    """Report `missing` and `extra` columns relative to the expected schema for each file that has records."""
    records = filter_records(
        decode_archive(archive.select("file_id", "content"), source)
    )
    # Emit one row per column name in each record, plus a null sentinel whose count is the file's record count.
    occurrences = records.select(
        "file_id", explode(array_union("_names", lit([None]))).alias("name")
    )
    expected_cols = lit(list(source.columns))
    actual_cols = collect_list("name")
    name_counts = occurrences.groupBy("file_id", "name").count()
    per_file = name_counts.groupBy("file_id").agg(
        array_except(expected_cols, actual_cols).alias("missing"),
        array_except(actual_cols, expected_cols).alias("extra"),
        F.max("count").alias("record_count"),
    )
    unpivoted = per_file.unpivot(
        ["file_id", "record_count"], ["missing", "extra"], "drift", "names"
    )
    return unpivoted.select(
        "file_id", explode_outer("names").alias("column_name"), "drift", "record_count"
    ).dropna()


def report_column_types(archive: DataFrame, source: Source) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file and across all files."""
    records = filter_records(
        decode_archive(archive.select("file_id", "content"), source)
    )
    cell = inline(arrays_zip("_names", "_values")).alias("column_name", "value")
    cells = records.select("file_id", cell)
    type_flag = (
        when(isnull("value"), 0)
        .when(col("value").rlike(r"(?i)\A(true|false)\z"), _BOOLEAN)
        .when(~is_number("value"), _TEXT)
        .when(parse_whole_number("value").isNull(), _FRACTIONAL)
        .otherwise(_WHOLE)
    )
    per_file = materialize(
        cells.filter("column_name IS NOT NULL")
        .groupBy("file_id", "column_name")
        .agg(count("value").alias("filled_count"), bit_or(type_flag).alias("kinds"))
    )
    overall = per_file.groupBy("column_name").agg(bit_or("kinds").alias("all_kinds"))
    return join_dimensions(per_file, {"column_name": overall}).select(
        "file_id",
        "column_name",
        "filled_count",
        _narrowest_type(col("kinds")).alias("file_type"),
        _narrowest_type(col("all_kinds")).alias("overall_type"),
    )


def _narrowest_type(type_mask: Column) -> Column:
    return (
        when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _WHOLE, "bigint")
        .when(type_mask.isin(_FRACTIONAL, _WHOLE | _FRACTIONAL), "double")
        .otherwise("string")
    )
