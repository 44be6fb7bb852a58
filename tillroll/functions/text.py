"""Validate, clean and parse IDs, names and numbers in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_replace, trim, when

_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks, so Spark treats dots, spaces and hyphens literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str | int | None) -> str:
    """Format a value as a SQL literal, for statements that cannot be parameterized."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def as_column(column: Column | str) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty, and false otherwise. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_non_blank(text: Column | str) -> Column:
    """Return true if the text contains any character other than a space, and false otherwise."""
    return is_non_empty(trim(as_column(text)))


def is_number(text: Column | str) -> Column:
    """Check whether the text consists of digits with an optional minus sign, fraction and exponent."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_whole_number(text: Column | str) -> Column:
    """Parse text as a bigint, or return null. Stricter than a cast, which would accept ` 4` and `+4`."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column | str) -> Column:
    """Parse text as a finite double, or return null. Stricter than a cast, which would accept `NaN` and `4d`."""
    number = as_column(text).try_cast("double")
    return when(is_number(text) & (F.abs(number) < float("inf")), number)


def keep_letters_and_spaces(text: Column | str) -> Column:
    """Strip non-letters from each word and join the words with single spaces. Return null if no letters remain.

    Hyphens and all whitespace characters are word separators.
    """
    normalized = regexp_replace(as_column(text), r"[-\p{IsWhite_Space}]", " ")
    cleaned = regexp_replace(normalized, r"[^\p{L} ]", "")
    return nullif(trim(regexp_replace(cleaned, " +", " ")), lit(""))
