"""Read CSV files that each have their own header line, followed by one record per non-empty line.

Spark's CSV reader applies one header to all files by position, which silently shifts the values of a file whose
columns are reordered. This reader matches every record to the header of its own file.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    decode,
    expr,
    first,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillroll.operators.joins import join_dimensions
from tillroll.sources.records import (
    BYTE_ORDER_MARK,
    FILE_ID,
    FILE_PATH,
    RECORD_NO,
    MAX_WHOLE_FILE_BYTES,
    file_origin_columns,
    is_small_file,
    get_metadata_columns,
    prepare_whole_files,
)
from tillroll.storage.scratch import materialize


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    quote: str = '"',
    encoding: str = "UTF-8",
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read plain or compressed CSV files of any size from `path`.

    `encoding` is UTF-8, ISO-8859-1, US-ASCII, UTF-16, UTF-16BE, UTF-16LE or UTF-32. In the last four, a newline byte
    can also be part of another character, so each file is read whole and is limited to 2 GB.
    """
    text = (
        col("value")
        if encoding.upper() == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    )
    is_read_whole = is_small_file(whole_file_bytes) | encoding.upper().startswith(
        ("UTF-16", "UTF-32")
    )
    records_df = decode_csv(
        prepare_whole_files(
            spark.read.text(path, wholetext=True).filter(is_read_whole), text
        ),
        sep,
        quote,
    )
    large_files_df = spark.read.text(path, lineSep="\n").filter(~is_read_whole)
    if large_files_df.isEmpty():
        return records_df
    lines_df = _with_line_numbers(large_files_df, text)
    return records_df.unionByName(
        _parse_records(
            lines_df.withColumn("_names", split_fields("_header", sep, quote)),
            sep,
            quote,
        )
    )


def decode_csv(files: DataFrame, sep: str = ",", quote: str = '"') -> DataFrame:
    """Parse CSV content into records. Quotes are escaped by doubling, and empty fields are null, quoted or not."""
    metadata_columns = get_metadata_columns(files)
    numbered_df = (
        files.select(*metadata_columns, split_lines("content").alias("_lines"))
        .withColumn("_names", split_fields(get("_lines", 0), sep, quote))
        .selectExpr(
            *metadata_columns,
            "_names",
            "posexplode_outer(slice(_lines, 2, size(_lines))) AS (_place, _line)",
        )
        .selectExpr(*metadata_columns, f"_place + 1L AS {RECORD_NO}", "_names", "_line")
    )
    return _parse_records(numbered_df, sep, quote)


def _parse_records(lines_df: DataFrame, sep: str, quote: str) -> DataFrame:
    parsed_columns = {
        "_values": split_fields("_line", sep, quote),
        "_damaged": lit(False),
    }
    return lines_df.withColumns(parsed_columns).drop("_header", "_line")


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines."""
    return array_remove(split(content, rf"\A{BYTE_ORDER_MARK}|\r?\n|\r\z"), "")


def split_fields(line: Column | str, sep: str = ",", quote: str = '"') -> Column:
    """Split a line into unquoted fields, converting empty fields to null."""
    if len(sep) != 1 or len(quote) != 1:
        raise ValueError("The CSV separator and quote must be single characters")
    sep_re = re.escape(sep)
    quote_re = re.escape(quote)
    field_pattern = rf"\G({quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}|[^{sep_re}]*+){sep_re}"

    def unquote(text: Column) -> Column:
        unquoted = replace(
            substring(text, 2, length(text) - 2), lit(quote * 2), lit(quote)
        )
        is_quoted = text.startswith(quote) & text.endswith(quote) & (text != quote)
        return (
            when(text.isin("", quote * 2), None)
            .when(is_quoted, unquoted)
            .otherwise(text)
        )

    return transform(
        regexp_extract_all(concat(line, lit(sep)), lit(field_pattern), 1), unquote
    )


def _with_line_numbers(scan_df: DataFrame, text: Column) -> DataFrame:
    """Add the header and record number to each line of a split file, using per-block line counts.

    The lines are materialized first, because a second scan may split the files into different blocks.
    """
    lines_df = materialize(
        scan_df.select(
            *file_origin_columns(),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
            regexp_replace(text, r"\r\z", "").alias("_line"),
        )
        .filter("_line != ''")
        .withColumn("_serial", monotonically_increasing_id())
    )
    running_window = Window.partitionBy("_block.file_path").orderBy(
        "_block.file_block_start"
    )
    block_offsets_df = (
        lines_df.groupBy("_block")
        .agg(
            count("*").alias("lines"), F.min(struct("_serial", "_line")).alias("first")
        )
        .select(
            "_block",
            first("first._line").over(running_window).alias("_header"),
            (
                F.sum("lines").over(running_window)
                - col("lines")
                - col("first._serial")
            ).alias("_shift"),
        )
    )
    numbered_df = join_dimensions(
        lines_df, {"_block": materialize(block_offsets_df)}
    ).withColumn(RECORD_NO, expr("_serial + _shift"))
    return numbered_df.filter(col(RECORD_NO) > 0).select(
        FILE_ID, FILE_PATH, RECORD_NO, "_header", "_line"
    )
