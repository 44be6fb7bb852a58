"""Declarative cleansing rules: apply column filters, then deduplicate by key.

not_null         rejects nulls
not_empty        rejects nulls and empty strings, but not whitespace-only strings
regex:<pattern>  rejects nulls and strings that contain no match for the Java pattern
dedup_key        adds the column to the table's deduplication key
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.config import read_config
from tillroll.functions.text import as_column, is_non_empty, quoted
from tillroll.operators.dedup import keep_first

_REGEX_PREFIX = "regex:"


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    text: str
    rule_set: str | None = None
    rule_id: int | None = None

    @property
    def is_key(self) -> bool:
        return self.text == "dedup_key"

    @property
    def pattern(self) -> str | None:
        return (
            self.text.removeprefix(_REGEX_PREFIX)
            if self.text.startswith(_REGEX_PREFIX)
            else None
        )

    @property
    def is_known(self) -> bool:
        return (
            self.text in ("not_null", "not_empty", "dedup_key")
            or self.pattern is not None
        )

    def passes(self) -> Column:
        """Return a boolean column, never null, that is true for rows that pass this filter."""
        column = as_column(self.column)
        if self.text == "not_null":
            return column.isNotNull()
        if self.text == "not_empty":
            return is_non_empty(column.cast("string"))
        if self.pattern is None:
            raise ValueError(
                f"{self.text!r} on {self.table}.{self.column} is not a filter"
            )
        return column.isNotNull() & column.rlike(self.pattern)

    def applies_to(self, tables: Mapping[str, DataFrame]) -> bool:
        """Return whether the rule is recognized and its column exists. Regex rules also require a string column."""
        dtype = (
            dict(tables[self.table].dtypes).get(self.column)
            if self.table in tables
            else None
        )
        return (
            self.is_known
            and dtype is not None
            and (self.pattern is None or dtype == "string")
        )


def load_rules(spark: SparkSession, path: str | None = None) -> list[Rule]:
    """Load a JSON rule file, by default the bundled one. Raise on unknown rules or invalid patterns.

    The file maps each table to `{"filters": {column: [rule, ...]}, "dedup_key": column or [column, ...]}`;
    both keys are optional.
    """
    rules = []
    for table, table_config in read_config(spark, path, "rules.json").items():
        if unknown := table_config.keys() - {"filters", "dedup_key"}:
            raise ValueError(
                f"Unknown parts in the rules of {table}: {sorted(unknown)}"
            )
        for column, rule_texts in table_config.get("filters", {}).items():
            rules += [Rule(table, column, text) for text in rule_texts]
        key = table_config.get("dedup_key") or []
        rules += [
            Rule(table, column, "dedup_key")
            for column in ([key] if isinstance(key, str) else key)
        ]
    if unknown := [rule.text for rule in rules if not rule.is_known]:
        raise ValueError(f"Unknown rules: {unknown}")
    require_valid_patterns(spark, rules)
    return rules


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Collect rules from a DataFrame with `table_name`, `column_name`, `rule_text`, `rule_set` and `rule_id`."""
    columns = "table_name", "column_name", "rule_text", "rule_set", "rule_id"
    return [Rule(*row) for row in rules_df.select(*columns).collect()]


def require_valid_patterns(spark: SparkSession, rules: Iterable[Rule]) -> None:
    """Raise if a pattern does not compile, before any data is read and even if it would never be evaluated."""
    for rule in rules:
        if rule.pattern is not None:
            try:
                getattr(spark._jvm, "java.util.regex.Pattern").compile(rule.pattern)
            except IllegalArgumentException as error:
                raise ValueError(
                    f"Invalid pattern on {rule.table}.{rule.column}: {rule.pattern!r}"
                ) from error


def require_known_tables(rules: Iterable[Rule], tables: Iterable[str]) -> None:
    """Raise if a rule references an unknown table, since a typo would leave the intended table uncleansed."""
    if unknown := {rule.table for rule in rules}.difference(tables):
        raise ValueError(f"Rules name unknown tables: {sorted(unknown)}")


def get_table_rules(rules: Iterable[Rule], table: str) -> list[Rule]:
    return [rule for rule in rules if rule.table == table]


def get_key_columns(rules: Iterable[Rule], df: DataFrame) -> list[str]:
    """Return the deduplication key columns from one table's rules, using their casing in `df`."""
    columns_by_lowercase = {name.lower(): name for name in df.columns}
    return list(
        dict.fromkeys(
            columns_by_lowercase.get(rule.column.lower(), rule.column)
            for rule in rules
            if rule.is_key
        )
    )


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every filter in one table's rules."""
    return reduce(and_, (rule.passes() for rule in rules if not rule.is_key), lit(True))


def apply_filters(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    return df.filter(passes_all(rules))


def cleanse(
    df: DataFrame,
    rules: Sequence[Rule],
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one table's filters, then keep the first valid row per key. Without a key, skip deduplication.

    Rules may reference any column, but only `columns` (all by default) are shuffled and returned.
    """
    columns = columns or df.columns
    key_columns = get_key_columns(rules, df)
    valid_df = apply_filters(df, rules)
    if key_columns:
        required_columns = dict.fromkeys([*columns, *key_columns, *order_by])
        valid_df = keep_first(
            valid_df.selectExpr(*map(quoted, required_columns)), key_columns, order_by
        )
    return valid_df.selectExpr(*map(quoted, columns))


def cleanse_tables(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    order_by: Sequence[str] = (),
    columns: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Cleanse each table with its own rules. Tables without rules keep all rows; rules for unknown tables raise."""
    require_known_tables(rules, tables)
    return {
        name: cleanse(
            df, get_table_rules(rules, name), order_by, (columns or {}).get(name)
        )
        for name, df in tables.items()
    }
