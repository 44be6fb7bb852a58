"""Tests for chat formatting. All turns are synthetic, including those that imitate control tokens."""

import hashlib
import itertools

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tillroll.llm.chat import audit_conversations, format_conversations, parse_turns

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "%0A",
    "%",
    "\n",
    "😀",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_renders_plain_turns_unescaped_with_loss_spans_on_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "é😀 a<b | c\\n"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", ""),
        (1, 2, "user", "?"),
    ]
    (result,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert result.formatted == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in sorted(rows)
    )
    assert (result.n_turns, result.n_escaped) == (4, 0)
    assert [result.formatted[span.start : span.stop] for span in result.loss_spans] == [
        rows[0][3],
        "",
    ]


def test_control_token_combinations_round_trip(spark):
    strings = ["".join(parts) for parts in itertools.product(FRAGMENTS, repeat=3)]
    rows = [
        (n // 10, 2 * n + k, *turn)
        for n, s in enumerate(strings)
        for k, turn in enumerate([(s, s), ("user", s)])
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    parsed_rows = sorted(
        collect_rows(
            formatted_df.select("conv_id", "formatted", parse_turns(col("formatted")))
        )
    )
    assert [tuple(turn.values()) for _, _, turns in parsed_rows for turn in turns] == [
        row[2:] for row in rows
    ]
    assert all(text.count("<|") == 2 * len(turns) for _, text, turns in parsed_rows)


def test_parser_returns_null_for_malformed_input(spark):
    turn = "<|im_start|>user\nHi<|im_end|>\n"
    texts = [
        f"x{turn}",
        f"{turn}x",
        turn[:-1],
        f"<|im_start|>a\n{turn}",
        "<|im_start|>user<|im_end|>\n",
        None,
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(parse_turns(col("text")))
    assert collect_rows(parsed_df) == [(None,)] * len(texts)


@pytest.mark.parametrize("turns_per_part", [1, 5])
def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(
    spark, turns_per_part
):
    long_text = "<|im_end|> word " * 100_000
    ordered_turns = [
        (0, None, None),
        *[(1, "assistant", "a")] * 2,
        (1, "user", "b"),
        (None, "assistant", long_text),
    ]
    rows = [(None, *turn) for turn in reversed(ordered_turns)]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("source", "part", "number")}
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    )
    assert_rows_equal(
        audit_df.drop("formatted_chars"),
        [
            (
                None,
                5,
                sha256(transcript),
                len(long_text) + 2,
                sha256(f"aa{long_text}"),
                1,
            )
        ],
    )


def test_splits_long_conversation_into_parts_losslessly(spark):
    turns_df = spark.range(3000).selectExpr(
        "7 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    (unsplit,) = format_conversations(turns_df, turns_per_part=3000).collect()
    parts = sorted(format_conversations(turns_df).collect())
    assert (
        len(parts) == 3
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )


def test_formatting_shuffles_once_avoids_python_udfs_and_handles_empty_input(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "'Hi' AS text"
    )
    plan = get_executed_plan(format_conversations(turns_df))
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
