"""The record schema shared by all file decoders.

A decoder takes a DataFrame with one file per row in `content`, passes its other columns through, and returns one row
per record with these columns:

    _record_no  the 1-based position in the file
    _names      the record's column names, exactly as they appear in the file
    _values     the record's values as strings, in the same order
    _damaged    whether the file is corrupt and could not be parsed

A file with no records, whether empty or corrupt, still produces one row, with a null `_record_no`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    regexp_extract,
    when,
)

FILE_ID = "_file_id"
FILE_PATH = "_file_path"
RECORD_NO = "_record_no"
BYTE_ORDER_MARK = "\ufeff"

# Columns that identify a record's origin. Bronze tables keep them, and sorting by them gives the arrival order.
ORIGIN_COLUMN_TYPES = {FILE_ID: "bigint", FILE_PATH: "string", RECORD_NO: "bigint"}

# Text files up to this size are read whole, which avoids a shuffle. Larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024

# The file extensions that Spark recognizes as compressed, and the assumed compression ratio.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_COMPRESSION_RATIO = 16


def is_compressed() -> Column:
    """Return whether a scanned row comes from a compressed file."""
    return col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)


def is_small_file(whole_file_bytes: int) -> Column:
    """Return whether a row's file is small enough to read whole. Whole and split reads produce the same records."""
    return (
        col("_metadata.file_size")
        * when(is_compressed(), _COMPRESSION_RATIO).otherwise(1)
        <= whole_file_bytes
    )


def prepare_whole_files(scan_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Convert a whole-file text scan into decoder input. Pass `text` to decode a `value` that is not UTF-8."""
    return scan_df.select(
        *file_origin_columns(),
        (col("value") if text is None else text).alias("content")
    )


def file_origin_columns() -> list[Column]:
    """Return the file ID and path columns for a scanned row. The ID is the numeric prefix of the file name."""
    numeric_prefix = regexp_extract("_metadata.file_name", r"\A-?\d+", 0)
    return [
        numeric_prefix.try_cast("bigint").alias(FILE_ID),
        col("_metadata.file_path").alias(FILE_PATH),
    ]


def get_field(name: str, names_column: str = "_names") -> Column:
    """Look up a record's value by exact field name, returning null if the field is missing."""
    return get("_values", array_position(names_column, name).cast("int") - 1)


def filter_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnotnull(RECORD_NO)).drop("_damaged")


def get_metadata_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "content"]
