import json

import pytest

from tests.support import assert_rows_equal, collect_rows
from tillroll.operators.dedup import keep_first, keep_last
from tillroll.operators.profile import count_violations
from tillroll.operators.rules import (
    Rule,
    cleanse,
    cleanse_tables,
    load_rules,
    get_table_rules,
)


def write_rules_file(tmp_path, rules):
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    return str(tmp_path / "rules.json")


@pytest.mark.parametrize(
    ("text", "passing"),
    [
        ("not_null", ["", " ", "abc", "regex:x"]),
        ("not_empty", [" ", "abc", "regex:x"]),
        ("regex:b", ["abc"]),
        ("regex:^regex:", ["regex:x"]),
        ("regex:", ["", " ", "abc", "regex:x"]),
    ],
)
def test_filters(spark, text, passing):
    df = spark.createDataFrame(
        [(value,) for value in (None, "", " ", "abc", "regex:x")], "value string"
    )
    assert_rows_equal(cleanse(df, [Rule("t", "value", text)]), zip(passing))


def test_not_empty_supports_numeric_columns(spark):
    df = spark.createDataFrame([(0,), (None,)], "value int")
    assert collect_rows(cleanse(df, [Rule("t", "value", "not_empty")])) == [(0,)]


def test_cleanse_filters_before_deduplicating_and_is_idempotent(spark):
    # Customer names are synthetic.
    long_name = " ".join(["Ada"] * 20_000)
    data = [
        (1, "a", "R2 D2"),
        (2, "a", "Émile Žák"),
        (3, "a", "Bo"),
        (4, "", "Bo"),
        (5, None, "Bo"),
    ]
    data.append((6, " ", long_name))
    rules = get_table_rules(load_rules(spark), "customers")
    df = spark.createDataFrame(
        data * 2, "row_no int, customer_id string, customer_name string"
    )
    cleansed_df = cleanse(df, rules, ["row_no"])
    assert_rows_equal(cleansed_df, [data[1], data[5]])
    assert_rows_equal(cleanse(cleansed_df, rules, ["row_no"]), [data[1], data[5]])


def test_rules_file_allows_case_insensitive_composite_keys_and_omitted_tables(
    spark, tmp_path
):
    rules = load_rules(
        spark, write_rules_file(tmp_path, {"lines": {"dedup_key": ["A", "b"]}})
    )
    data = [(1, "x", None), (2, "x", None), (3, "x", "y")]
    df = spark.createDataFrame(data, "n int, a string, b string")
    cleansed = cleanse_tables({"lines": df, "other": df}, rules, ["n"])
    assert_rows_equal(cleansed["lines"], [data[0], data[2]])
    assert_rows_equal(cleansed["other"], data)
    with pytest.raises(ValueError, match="unknown tables"):
        cleanse_tables({"line": df}, rules)


@pytest.mark.parametrize(
    ("parts", "message"),
    [
        ({"filters": {"a": ["positive"]}}, "Unknown rules"),
        ({"filters": {"a": ["regex:("]}}, "Invalid pattern"),
        ({"dedupe_key": "a"}, "Unknown parts"),
    ],
)
def test_invalid_rules_file_fails_on_load(spark, tmp_path, parts, message):
    with pytest.raises(ValueError, match=message):
        load_rules(spark, write_rules_file(tmp_path, {"orders": parts}))


def test_invalid_regex_in_rules_table_fails_even_on_empty_input(spark):
    columns = ["rule_id", "rule_set", "table_name", "column_name", "rule_text"]
    rules_df = spark.createDataFrame([(1, "s", "t", "a", "regex:[")], columns)
    with pytest.raises(ValueError, match="Invalid pattern"):
        count_violations({"t": spark.createDataFrame([], "a string")}, rules_df)


def test_deduplication_keeps_same_whole_row_regardless_of_partitioning(spark):
    df = spark.createDataFrame(
        [("k", 2, "a", None), ("k", 1, None, "z"), ("k", 3, "b", "b")],
        ["key", "n", "x", "y"],
    )
    for input_df in (df, df.repartition(3)):
        assert collect_rows(keep_first(input_df, ["key"], ["n"])) == [
            ("k", 1, None, "z")
        ]
        assert collect_rows(keep_last(input_df, ["key"], ["n"])) == [("k", 3, "b", "b")]
        assert collect_rows(keep_first(input_df, ["key"])) == [("k", 1, None, "z")]
