"""Data profiling helpers for inspecting a table before choosing its cleansing rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from tillroll.functions.text import as_column, is_non_empty, quoted
from tillroll.operators.joins import union_all
from tillroll.operators.rules import (
    Rule,
    require_valid_patterns,
    rules_from_table,
    get_table_rules,
)


def preview(tables: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows from each table, labeled with `table_name`."""
    return stack_tables({name: df.limit(num_rows) for name, df in tables.items()})


def stack_tables(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each string column's null, empty, padded and distinct counts, maximum length and most frequent value.

    A single scan computes the value counts of every column, and all statistics are derived exactly from those.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(
        posexplode(array(*map(quoted, string_columns))).alias("place", "value")
    )
    # Add a zero count per column so that the columns of an empty table still appear in the result.
    zero_counts = df.sparkSession.range(
        len(string_columns), numPartitions=1
    ).selectExpr("int(id) AS place", "0L AS count")
    value_counts = union_all([unpivoted.groupBy("place", "value").count(), zero_counts])
    stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        expr("sum(IF(value = '', count, 0)) AS empty_count"),
        expr(
            "sum(IF(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS padded_count"
        ),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        expr(
            "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    named_stats = stats.select(
        get(lit(string_columns), "place").alias("column_name"), "*"
    )
    return named_stats.selectExpr(
        "* EXCEPT (place, top)", "top.value AS top_value", "-top.rarity AS top_count"
    )


def find_key_conflicts(
    df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in any of `compare_columns`, so it matters which row deduplication keeps."""
    variants = (
        df.filter(is_non_empty(key))
        .groupBy(as_column(key).alias("own_id"), *map(quoted, compare_columns))
        .agg(count("*").alias("_rows"), F.min("row_no").alias("_first"))
    )

    def has_conflict(name: str) -> Column:
        return expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")

    differing_columns = (
        when(has_conflict(quoted(name)), name) for name in sorted(compare_columns)
    )
    key_stats = variants.groupBy("own_id").agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("variant_count"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
        F.min("_first").alias("first_row_no"),
    )
    return key_stats.filter("variant_count > 1")


def count_violations(tables: Mapping[str, DataFrame], rules_df: DataFrame) -> DataFrame:
    """Count the rows that fail each filter, and those among them that fail no other filter in its rule set.

    Each table is scanned once for all rule sets. A rule that cannot be applied is listed with null counts.
    """
    filters = rules_df.filter("rule_text != 'dedup_key'")
    applicable_rules = [
        rule for rule in rules_from_table(filters) if rule.applies_to(tables)
    ]
    require_valid_patterns(rules_df.sparkSession, applicable_rules)
    skipped_df = filters.filter(
        ~col("rule_id").isin([rule.rule_id for rule in applicable_rules])
    ).selectExpr(
        "rule_id",
        "rule_set",
        "false AS applied",
        *(
            f"bigint(NULL) AS {name}"
            for name in ("rows_checked", "rows_failed", "rows_failed_alone")
        ),
    )
    table_names = sorted({rule.table for rule in applicable_rules})
    return union_all(
        [
            skipped_df,
            *(
                _count_failures(tables[name], get_table_rules(applicable_rules, name))
                for name in table_names
            ),
        ]
    )


def _count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    flags = {rule: f"fails_{index}" for index, rule in enumerate(rules)}
    flags_df = df.select(
        *((~rule.passes()).cast("int").alias(flag) for rule, flag in flags.items())
    )

    def build_rule_counts(rule: Rule) -> Column:
        failures_in_set = " + ".join(
            flag for other, flag in flags.items() if other.rule_set == rule.rule_set
        )
        return struct(
            lit(rule.rule_id).cast("bigint").alias("rule_id"),
            lit(rule.rule_set).alias("rule_set"),
            expr(f"count_if({flags[rule]} = 1) AS rows_failed"),
            expr(
                f"count_if({flags[rule]} = 1 AND {failures_in_set} = 1) AS rows_failed_alone"
            ),
        )

    totals = flags_df.agg(
        count("*").alias("rows_checked"),
        array(*map(build_rule_counts, rules)).alias("rules"),
    )
    return totals.selectExpr("inline(rules)", "true AS applied", "rows_checked")
