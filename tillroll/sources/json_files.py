"""Read JSON files that contain a single object or an array of objects, with any line layout and any keys."""

import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tillroll.functions.binding import let
from tillroll.operators.joins import join_dimensions
from tillroll.sources.json_split import LONGEST_TEXT, split_into_parts
from tillroll.sources.records import (
    BYTE_ORDER_MARK,
    FILE_ID,
    FILE_PATH,
    RECORD_NO,
    MAX_WHOLE_FILE_BYTES,
    is_small_file,
    get_metadata_columns,
    prepare_whole_files,
)
from tillroll.storage.scratch import materialize

# Accept standard JSON only, and lift the parser limits that would cause a valid file to be flagged as corrupt.
_STRICT_PARSER_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(
        ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(LONGEST_TEXT)
    ),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Spark stops parsing after the first value. Requiring a random sentinel key after it detects trailing text.
_SENTINEL_KEY = uuid.uuid4().hex


def read_json(
    spark: SparkSession,
    path: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read plain or compressed JSON files of any size from `path`."""
    is_small = is_small_file(whole_file_bytes)

    def scan_large_files(separator: str) -> DataFrame:
        return spark.read.text(path, lineSep=separator).filter(~is_small)

    records_df = decode_json(
        prepare_whole_files(spark.read.text(path, wholetext=True).filter(is_small))
    )
    return (
        records_df
        if scan_large_files("}").isEmpty()
        else records_df.unionByName(_decode_in_parts(scan_large_files))
    )


def decode_json(files: DataFrame) -> DataFrame:
    """Parse each object into keys and values. Other content, such as a truncated file, is corrupt and has no records.

    Non-string values keep their original text, at any nesting depth. A byte-order mark is ignored.
    """
    metadata_columns = get_metadata_columns(files)
    files = files.withColumn(
        "content",
        expr(f"IF(content LIKE '{BYTE_ORDER_MARK}%', substr(content, 2), content)"),
    )
    parsed_df = files.select(
        *metadata_columns, *_get_parse_expressions(files.sparkSession)
    )
    is_valid = f"""
        size(_frame) = 2 AND map_contains_key(get(_frame[1], 0), '{_SENTINEL_KEY}')
        AND forall(_frame[0], x -> x IS NOT NULL) AND (size(_frame[0]) = 1 OR NOT _is_object)"""
    objects_df = parsed_df.selectExpr(
        *metadata_columns, "_has_text", f"IF({is_valid}, _frame[0], NULL) AS _objects"
    )
    return (
        objects_df.withColumn("_damaged", expr("_has_text AND _objects IS NULL"))
        .selectExpr(
            *metadata_columns,
            "_damaged",
            "posexplode_outer(_objects) AS (_place, _object)",
        )
        .selectExpr(
            *metadata_columns,
            f"_place + 1L AS {RECORD_NO}",
            "map_keys(_object) AS _names",
            "map_values(_object) AS _values",
            "_damaged",
        )
    )


@lru_cache(maxsize=4)
def _get_parse_expressions(spark: SparkSession) -> tuple[Column, ...]:
    """Build the expressions that parse a file's `content`. They are large, so they are cached per session."""
    is_object = expr(r"TRIM(LEADING ' \t\r\n' FROM content)").startswith("{")
    framed = concat(
        when(is_object, "[[").otherwise("["),
        "content",
        when(is_object, "]").otherwise(""),
        lit(f',[{{"{_SENTINEL_KEY}":""}}]]'),
    )
    quoted_json = _quote_numbers(let(framed, _quote_nested_values))
    return (
        (col("content") != "").alias("_has_text"),
        is_object.alias("_is_object"),
        from_json(
            quoted_json, "array<array<map<string,string>>>", _STRICT_PARSER_OPTIONS
        ).alias("_frame"),
    )


def _decode_in_parts(scan_files: Callable[[str], DataFrame]) -> DataFrame:
    """Decode large files in parts, numbering records per file. One corrupt part marks the whole file as corrupt."""
    part_record_no = expr(f"{RECORD_NO} - int(_part > 0)")
    decoded_df = (
        decode_json(split_into_parts(scan_files))
        .withColumn(RECORD_NO, part_record_no)
        .filter(f"NOT {RECORD_NO} <=> 0")
    )
    records_df = materialize(decoded_df.withColumn("_part", struct(FILE_PATH, "_part")))

    file_window = Window.partitionBy(f"_part.{FILE_PATH}")
    part_counts_df = records_df.groupBy("_part").agg(
        count(RECORD_NO).alias("records"), F.max("_damaged").alias("damaged")
    )
    part_offsets_df = part_counts_df.select(
        "_part",
        (F.sum("records").over(file_window.orderBy("_part")) - col("records")).alias(
            "_before"
        ),
        F.max("damaged").over(file_window).alias("_spoilt"),
    )
    valid_df = join_dimensions(
        records_df, {"_part": materialize(part_offsets_df.filter("NOT _spoilt"))}
    )
    numbered_df = valid_df.withColumn(RECORD_NO, col(RECORD_NO) + col("_before")).drop(
        "_part", "_before", "_spoilt"
    )
    corrupt_df = (
        records_df.filter("_damaged").select(FILE_ID, FILE_PATH, "_damaged").distinct()
    )
    return numbered_df.unionByName(corrupt_df, allowMissingColumns=True)


def _quote_numbers(text: Column) -> Column:
    """Quote the records' numeric values, which Spark would otherwise normalize (e.g. `1.50` to `1.5`)."""
    skip_pattern = rf'(?:[^":]++|{_STRING_PATTERN}|:\s*+(?![-\d]))*+'
    return regexp_replace(
        text, rf"\G({skip_pattern}:\s*+)({_NUMBER_PATTERN})", '$1"$2"'
    )


def _quote_nested_values(framed: Column) -> Column:
    """Encode each valid nested value of the framed records as a string, so that Spark returns it verbatim.

    The text is split into tokens that end in a bracket. If the k-th opening bracket is token p (both zero-based),
    then p - k closing brackets precede it and it opens at depth 2k - p. This avoids a sequential pass to track depth.
    """
    record_depth = 3

    def rewrite_tokens(tokens: Column) -> Column:
        def find_bracket_positions(brackets: str) -> Column:
            positions = transform(
                tokens,
                lambda token, pos: when(substring(token, -1, 1).isin(*brackets), pos),
            )
            return array_compact(positions)

        def concat_tokens(after_pos: Column, last_pos: Column) -> Column:
            return concat_ws(
                "",
                F.slice(tokens, after_pos + 2, greatest(last_pos - after_pos, lit(0))),
            )

        def rebuild_json(close_positions: Column) -> Column:
            def build_segment(open_pos: Column, index: Column) -> Column:
                prefix = concat_tokens(get(close_positions, index), open_pos)
                value = concat(
                    substring(tokens[open_pos], -1, 1),
                    concat_tokens(open_pos, get(close_positions, index + 1)),
                )
                return concat(
                    let(prefix, lambda text: left(text, length(text) - 1)),
                    let(value, _to_json_string),
                )

            open_positions = F.filter(
                find_bracket_positions("[{"), lambda pos, k: 2 * k - pos == record_depth
            )
            suffix = concat_tokens(element_at(close_positions, -1), size(tokens) - 1)
            return concat_ws("", transform(open_positions, build_segment), suffix)

        return let(
            array_prepend(
                F.filter(
                    find_bracket_positions("]}"),
                    lambda pos, k: pos - 2 * k - 1 == record_depth,
                ),
                -1,
            ),
            rebuild_json,
        )

    tokens = regexp_extract_all(
        framed, lit(rf'\G(?:[^\[\]{{}}"]++|{_STRING_PATTERN})*+[\[\]{{}}]'), 0
    )
    return when(framed.rlike(r":\s*+[\[{]"), let(tokens, rewrite_tokens)).otherwise(
        framed
    )


def _to_json_string(value: Column) -> Column:
    """Encode JSON text as a JSON string. Invalid text is left unchanged, so its file is still flagged as corrupt."""
    is_valid = from_json(
        concat(lit('{"value":'), value, lit(',"end":true}')),
        "end boolean",
        _STRICT_PARSER_OPTIONS,
    )["end"]
    return when(is_valid, btrim(to_json(array(value)), lit("[]"))).otherwise(value)
