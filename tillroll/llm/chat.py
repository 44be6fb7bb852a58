r"""Render conversations as ChatML training text, with round-trip validation. Runs entirely in the JVM.

    conversation = { turn }
    turn         = "<|im_start|>" role "\n" content "<|im_end|>" "\n"

The parser removes one backslash from every `<\|`, `<\\|` and so on, and decodes `%0A` and `%25` in a role as a newline
and a percent sign. Each turn is rendered unescaped, parsed, and compared with its source. If they differ, it is
rendered again at the next escaping level, so text that needs no escaping is left unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    floor,
    format_string,
    instr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tillroll.functions.binding import let
from tillroll.llm.runtime import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Far more turns than fit in a model's context window, but few enough to fit in one task's memory.
TURNS_PER_PART = 1024

_PART_KEYS = ("conv_id", "part", "is_whole")
# Matches one turn. The parser allows `<|` only in the two delimiters, which also rejects similar control tokens.
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*+\n.*?)<\|im_end\|>\n"
_TURNS_TYPE = "array<struct<role: string, text: string>>"


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per `conv_id` and `part`.

    Each row has the `formatted` text, `n_turns`, `n_escaped` (turns that needed escaping) and `loss_spans`. A span
    locates the content of a `loss_role` turn: `start` and `stop` in code points, `byte_start` and `byte_stop` in UTF-8
    bytes. The job fails if the formatted text does not parse back to its source turns.

    A conversation of up to `turns_per_part` turns has a single part, numbered 0, with `is_whole` set. Longer ones are
    split at turn numbers that are multiples of `turns_per_part`, to distribute them across tasks. Concatenating the
    parts gives the full text.

    A null role or text is treated as empty. Null `turn` values sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.
    """
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    oversized_df = (
        turns_df.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > turns_per_part)
    )
    source_df = turns_df.select("conv_id", "turn", struct(role, text).alias("source"))
    is_whole = isnull("count")
    part_columns = {
        "is_whole": is_whole,
        "part": when(is_whole, 0).otherwise(floor(col("turn") / turns_per_part)),
    }
    source_df = source_df.join(
        stored(oversized_df), expr("conv_id <=> long_id"), "left"
    ).withColumns(part_columns)

    # Shuffle the raw turns once, and derive the larger rendered columns after the shuffle.
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(
        asc_nulls_last("turn"), "source"
    )
    numbered_df = source_df.withColumn("number", row_number().over(turn_window))
    rendered_df = numbered_df.withColumn(
        "rendered", explode(array(_render_with_minimal_escaping(col("source"))))
    )
    cumulative_window = Window.partitionBy(*_PART_KEYS).orderBy("number")
    content = substr("rendered", instr("rendered", "\n") + 1)
    offsets = []
    for prefix, length_fn in (("", F.length), ("byte_", octet_length)):
        end = F.sum(length_fn("rendered")).over(cumulative_window)
        offsets += [
            (end - length_fn(content)).alias(f"{prefix}start"),
            (end - len(TURN_END)).alias(f"{prefix}stop"),
        ]
    spans_df = rendered_df.withColumn("span", struct(*offsets))

    sorted_turns = sort_array(
        collect_list(struct("number", "source", "rendered", "span"))
    )
    parts_df = spans_df.groupBy(*_PART_KEYS).agg(sorted_turns.alias("turns"))
    round_trip_error = raise_error(
        format_string("Conversation %s does not parse back to its turns", "conv_id")
    )
    validated_text = let(
        concat_ws("", "turns.rendered"),
        lambda formatted: when(
            parse_turns(formatted) == col("turns.source"), formatted
        ).otherwise(round_trip_error),
    )
    return parts_df.select(
        *_PART_KEYS,
        validated_text.alias("formatted"),
        size("turns").cast("long").alias("n_turns"),
        size(
            F.filter(
                "turns", lambda turn: turn.rendered != _render_turn(turn.source, 0)
            )
        ).alias("n_escaped"),
        F.filter("turns", lambda turn: turn.source.role == loss_role).span.alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse the `role` and `text` of each turn. Return null unless the text consists solely of well-formed turns."""

    def parse_turn(body: Column) -> Column:
        role = _unescape(substring_index(body, "\n", 1))
        role = replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))
        return struct(
            role.alias("role"),
            _unescape(substr(body, instr(body, "\n") + 1)).alias("text"),
        )

    def validate_and_parse(bodies: Column) -> Column:
        delimiter_bytes = len(TURN_START + TURN_END)
        matched_bytes = aggregate(
            bodies, lit(0), lambda acc, body: acc + octet_length(body) + delimiter_bytes
        )
        is_well_formed = (matched_bytes == octet_length(formatted)) & ~exists(
            bodies, lambda body: body.contains("<|")
        )
        return when(is_well_formed, transform(bodies, parse_turn).cast(_TURNS_TYPE))

    return let(regexp_extract_all(formatted, lit(_TURN_PATTERN)), validate_and_parse)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = (span.byte_start + 1).cast("int")
            length = (span.byte_stop - span.byte_start).cast("int")
            return _unescape(substring(encoded, start, length).cast("string"))

        return concat_ws("", transform(loss_spans, extract_span))

    return let(formatted.cast("binary"), concat_spans)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss text, parsed from the formatted text and its loss mask.

    `turns_sha256` covers each turn's role and text, each followed by a newline. SHA-256 digests cannot be merged across
    parts, so the parsed parts of a long conversation are aggregated into one row, which limits it to 2 GB.
    """

    def concat_parts(name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct(isnull("part"), "part", name)))
        return concat_ws("", sorted_parts[name]).alias(name)

    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_escaped")
    )
    merged_df = (
        _parse_formatted_parts(formatted_df.filter("NOT is_whole"))
        .groupBy("conv_id")
        .agg(concat_parts("listing"), concat_parts("loss"), *sums)
    )
    return merged_df.unionByName(
        _parse_formatted_parts(formatted_df.filter("is_whole")).drop("part")
    ).select(
        "conv_id",
        "n_turns",
        sha2("listing", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _parse_formatted_parts(formatted_df: DataFrame) -> DataFrame:
    text = col("formatted")
    serialized_turns = concat_ws(
        "",
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
    )
    return formatted_df.withColumn("turns", parse_turns(text)).select(
        "conv_id",
        "part",
        serialized_turns.alias("listing"),
        extract_loss_text(text, col("loss_spans")).alias("loss"),
        size("turns").alias("n_turns"),
        F.length(text).alias("formatted_chars"),
        "n_escaped",
    )


def _render_with_minimal_escaping(source: Column) -> Column:
    """Render a turn at the lowest escaping level that round-trips through the parser."""
    candidates = (
        let(
            _render_turn(source, level),
            lambda rendered: when(parse_turns(rendered) == array(source), rendered),
        )
        for level in range(3)
    )
    return coalesce(*candidates)


def _render_turn(source: Column, level: int) -> Column:
    """Render one turn. Level 0 escapes nothing, level 1 escapes the content, and level 2 also escapes the role."""
    role = source.role
    text = _escape(source.text) if level else source.text
    if level > 1:
        role = _escape(
            replace(replace(role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))
        )
    return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")
