"""Split a JSON array that is too large for one task into arrays of about a thousand records.

The file is read in chunks that end at a closing brace, which Spark can do in parallel for any line layout. Running
totals of the preceding quotes and braces determine whether that brace ends a record or is inside a string or a
nested value. Only those counts, one row per chunk, are sorted; the text is joined back afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillroll.sources.records import FILE_ID, FILE_PATH, file_origin_columns
from tillroll.storage.scratch import materialize

# A prime, so that chunks often end on a record boundary even if every record has the same number of braces.
BRACES_PER_PIECE = 1009
# Spark's maximum string size. Records that exceed it fail the job and are never silently dropped.
LONGEST_TEXT = 2**31 - 64


def split_into_parts(scan_files: Callable[[str], DataFrame]) -> DataFrame:
    """Split files into small JSON documents in `content`, numbered by `_part`.

    `scan_files` reads the files as text with a given line separator.

    Every part but the first starts with an empty object as a placeholder for the earlier records, so the file is
    valid if and only if all of its parts are. A file with unbalanced quotes or braces is always corrupt, so it is
    not reassembled: its only part is a single opening bracket.
    """
    chunks_df = materialize(_group_lines_into_chunks(scan_files("}")))
    assignments_df = materialize(
        _place(chunks_df.join(_estimate_file_lengths(scan_files("{")), FILE_PATH))
    )
    assigned_chunks_df = chunks_df.select("serial", "text").join(
        assignments_df.filter("is_balanced"), "serial"
    )
    restored_text = expr("IF(has_brace, text || '}', text)")
    parts_df = assigned_chunks_df.groupBy(FILE_ID, FILE_PATH, "_part").agg(
        _concat_ordered(restored_text, "end", "").alias("text"),
        F.max("is_last").alias("is_last"),
    )
    unbalanced_df = assignments_df.filter("is_last AND NOT is_balanced").selectExpr(
        FILE_ID, FILE_PATH, "0L", "'['"
    )
    content_expr = "IF(_part > 0, '[{}', '') || text || IF(is_last, '', ']') AS content"
    return parts_df.selectExpr(FILE_ID, FILE_PATH, "_part", content_expr).union(
        unbalanced_df
    )


def _group_lines_into_chunks(text: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks. `skeleton` holds a chunk's braces and the quotes that may enclose them."""
    lines_df = text.select(
        *file_origin_columns(),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        "value",
    )
    grouped_lines = lines_df.groupBy(
        expr(f"line DIV {BRACES_PER_PIECE}").alias("run"),
        FILE_ID,
        FILE_PATH,
        "file_block_start",
    )
    chunks_df = grouped_lines.agg(
        F.min("line").alias("serial"),
        _concat_ordered(col("value"), "line", "}").alias("text"),
    )
    return chunks_df.withColumns(
        {
            "bytes": octet_length("text") + 1,
            "has_comma": col("text").rlike(r"\A\s*,"),
            "skeleton": regexp_replace(
                "text", r'(?:[^"{}\\]++|\\.|"[^"{}\\]*+")++', ""
            ),
        }
    )


def _estimate_file_lengths(text: DataFrame) -> DataFrame:
    """Estimate each file's length in bytes, assuming that every line ends with a separator.

    A scan does not report whether the last line had one, and a compressed file's size does not give its text length.
    However, a file ends in a closing brace if and only if this estimate exceeds the total length of its chunks.
    """
    line_lengths_df = text.select(
        *file_origin_columns(), (octet_length("value") + 1).alias("bytes")
    )
    return line_lengths_df.groupBy(FILE_PATH).agg(F.sum("bytes").alias("other_length"))


def _place(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's end byte offset, its part number, and whether its file's quotes and braces are balanced."""
    file_window = Window.partitionBy(FILE_PATH)
    running_window = file_window.orderBy("file_block_start", "serial")

    def sum_preceding(column_name: str) -> Column:
        return F.sum(column_name).over(running_window) - col(column_name)

    counts_df = chunks_df.withColumns(
        {
            "quotes": regexp_count("skeleton", lit('"')),
            "from_outside": _brace_depth_delta(col("skeleton")),
            "from_inside": _brace_depth_delta(concat(lit('"'), "skeleton")),
        }
    )
    is_part_start = (sum_preceding("change") == 0) & expr(
        "is_outside AND has_comma AND end > bytes"
    )
    is_balanced = (F.sum("change").over(file_window) == 0) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    is_within_limit = expr("end - part_start") <= LONGEST_TEXT
    size_error = raise_error(
        format_string("The records of %s are too large to be held", FILE_PATH)
    )
    return (
        counts_df.withColumns(
            {
                "end": F.sum("bytes").over(running_window),
                "is_outside": sum_preceding("quotes") % 2 == 0,
            }
        )
        .withColumn("is_last", lead("serial").over(running_window).isNull())
        .withColumn("has_brace", expr("NOT is_last OR end < other_length"))
        .withColumn(
            "change",
            expr("IF(is_outside, from_outside, from_inside) + int(NOT has_brace)"),
        )
        .withColumns({"opens": is_part_start, "is_balanced": is_balanced})
        .withColumn(
            "part_start", F.max(expr("IF(opens, end - bytes, 0)")).over(running_window)
        )
        .withColumn("_part", count_if("opens").over(running_window))
        .withColumn(
            "_part",
            when(is_within_limit | ~col("is_balanced"), col("_part")).otherwise(
                size_error
            ),
        )
        .select(
            FILE_ID,
            FILE_PATH,
            "serial",
            "end",
            "_part",
            "is_last",
            "has_brace",
            "is_balanced",
        )
    )


def _brace_depth_delta(skeleton: Column) -> Column:
    """Count opening minus closing braces outside strings.

    Assumes that the text starts outside a string and is followed by a closing brace.
    """
    without_strings = regexp_replace(concat(skeleton, lit("}")), r'"[^"]*+(?:"|\z)', "")
    return regexp_count(without_strings, lit(r"\{")) - regexp_count(
        without_strings, lit(r"\}")
    )


def _concat_ordered(text: Column, order_by: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("text"))))["text"],
        separator,
    )
