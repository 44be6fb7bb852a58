"""Parse dates in mixed formats. Results are independent of the current time, locale and session time zone.

Trying `to_date` with each format in turn costs an exception for every failed attempt. These functions instead match
the text with a regex, normalize it to `year-month-day` and cast the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    lit,
    lower,
    make_date,
    overlay,
    raise_error,
    regexp_replace,
    substring,
    trim,
    unix_seconds,
    when,
    year,
)

from tillroll.functions.binding import let
from tillroll.functions.text import as_column

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_name_pattern(names: Sequence[str]) -> str:
    return "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in names) + ")"


_YEAR = r"((?!0000)\d{4})"
_DAY_OR_MONTH = r"(\d\d?)"
_MONTH_NUMBER = r"(0?\d|1[0-2])"
_MONTH = _build_name_pattern(MONTHS)
_MONTH_ABBR = rf"(?=([a-z]{{3}})){_MONTH}"
_TIME = r"[ T]\d\d?:\d\d(?::\d\d)?"

# Each format is a (pattern, replacement) pair that produces `year-month-day`. The first match wins, so day-first
# applies only when the first number cannot be a month.
_DAY_FIRST_FORMAT = (rf"{_DAY_OR_MONTH}([-/]){_DAY_OR_MONTH}\2{_YEAR}", "$4-$3-$1")
_NUMERIC_FORMATS = [
    (rf"{_MONTH_NUMBER}([-/]){_DAY_OR_MONTH}\2{_YEAR}", "$4-$1-$3"),
    (rf"{_YEAR}([-/]){_DAY_OR_MONTH}\2{_DAY_OR_MONTH}", "$1-$3-$4"),
    _DAY_FIRST_FORMAT,
    (rf"{_YEAR}(\d\d)(\d\d)", "$1-$2-$3"),
]
_NAMED_MONTH_FORMAT = (
    rf"{_DAY_OR_MONTH}([- ]){_MONTH_ABBR}\2{_YEAR}|{_MONTH_ABBR} {_DAY_OR_MONTH}, {_YEAR}",
    "$4$7-$3$5-$1$6",
)

# Regex replacements, applied in order, that normalize a hand-typed date to a standard format.
_HAND_TYPED_REWRITES = [
    (rf"\A{_build_name_pattern(WEEKDAYS)}(?:, *| +)", ""),
    (rf"{_TIME}(?: ?[AP]M)?(?: ?(?:Z|[+-]\d\d(?::?\d\d)?))?\z", " 0:00"),
    (r"(?<=\d)(?:st|nd|rd|th)\b", ""),
    (" of ", " "),
    (rf"\b({_MONTH})\.", "$1"),
    (r"\.", "/"),
    (r"\A((?:\d\d?[-/ ]\w+[-/ ]|[a-z]+ \d\d?, ))(\d\d)(?: 0:00)?\z", r"$1\20$2"),
]

_SEPARATOR = r"(?:[,.]? |[-/])"
_LENIENT_DAY = rf"{_DAY_OR_MONTH}(?:st|nd|rd|th)?"
_LENIENT_MONTH = rf"(?=([a-z]{{3}}))(?:sept|{_MONTH})"
_LENIENT_YEAR = r"(\d{4}|\d\d)"
_LENIENT_TIME = r"(?: at | |T)\d\d?:\d\d(?::\d\d(?:\.\d++)?)?(?: ?[AP]M)?(?: ?(?:Z|UTC|GMT|[+-]\d\d:?\d\d))?"

# (pattern, replacement) pairs that normalize lenient formats to standard ones. Two-digit years are expanded later.
_LENIENT_FORMATS = [
    (
        rf"{_LENIENT_MONTH}{_SEPARATOR}{_LENIENT_DAY}{_SEPARATOR}{_LENIENT_YEAR}",
        "$2 $1 $3",
    ),
    (
        rf"{_LENIENT_DAY}{_SEPARATOR}{_LENIENT_MONTH}{_SEPARATOR}{_LENIENT_YEAR}",
        "$1 $2 $3",
    ),
    (rf"{_YEAR}{_SEPARATOR}{_LENIENT_MONTH}{_SEPARATOR}{_LENIENT_DAY}", "$3 $2 $1"),
    (rf"{_DAY_OR_MONTH}{_LENIENT_MONTH}{_LENIENT_YEAR}", "$1 $2 $3"),
    (rf"{_YEAR}([-/ ]){_DAY_OR_MONTH}\2{_DAY_OR_MONTH}", "$1-$3-$4"),
    (rf"{_DAY_OR_MONTH}([-/ ]){_DAY_OR_MONTH}\2{_YEAR}", "$1-$3-$4"),
]


def _match_format(text: Column, date_format: tuple[str, str]) -> tuple[Column, Column]:
    """Return whether the text matches the format, and the normalized text if it does."""
    pattern = rf"(?i)\A *+(?:{date_format[0]})(?:{_TIME})? *+\z"
    return text.rlike(pattern), regexp_replace(text, pattern, date_format[1])


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse the standard date formats, ignoring case, surrounding spaces and one trailing time component.

    Supported formats are `2022-08-21`, `2022/8/21`, `20220821`, `8/21/2022`, `8-21-2022`, `21 August 2022`,
    `21-Aug-2022` and `Aug 21, 2022`. Numeric dates ending in the year are month-first unless the first number exceeds
    12. Unrecognized text and invalid dates return null, or fail the job if `strict` is set and the text is not empty.
    """
    text = as_column(text)
    has_month_name, normalized = _match_format(text, _NAMED_MONTH_FORMAT)
    month = find_in_set(
        lower(substring(normalized, 6, 3)), lit(",".join(name[:3] for name in MONTHS))
    )
    candidates = [
        when(*_match_format(text, date_format)) for date_format in _NUMERIC_FORMATS
    ]
    date = coalesce(
        *candidates,
        when(has_month_name, overlay(normalized, month.cast("string"), 6, 3)),
    ).try_cast("date")
    return require_parsed_date(date, text) if strict else date


def require_parsed_date(date: Column, text: Column) -> Column:
    """Return the parsed date, failing the job if it is null and the source text is not empty."""
    return coalesce(
        date,
        when(text != "", raise_error(format_string("Unreadable date: '%s'", text))),
    )


def parse_hand_typed_date(text: Column | str) -> Column:
    """Parse dates such as `Fri 5 Mar 2021`, `5th of March 2021`, `5.3.21` or `3/5/2021 2:11 PM`.

    A trailing two-digit year means 20YY, UTC offsets are ignored, and missing components are never inferred.
    Any input that `parse_date` accepts gives the same result here.
    """
    text = trim(as_column(text))
    for pattern, replacement in _HAND_TYPED_REWRITES:
        text = regexp_replace(text, f"(?i){pattern}", replacement)
    return let(text, parse_date)


def parse_lenient_date(text: Column | str) -> Column:
    """Parse dates such as `Sept 5 21`, `Mar-05-21`, `5. March 2021`, `2021 March 5th`, `05MAR2021` or `21 8 2022`.

    A leading weekday and a trailing time, including fractional seconds and time zone, are ignored. Two-digit years
    are always 20YY.
    """

    def normalize_format(cleaned: Column) -> Column:
        candidates = []
        for date_pattern, replacement in _LENIENT_FORMATS:
            pattern = rf"(?i)\A(?:{_build_name_pattern(WEEKDAYS)},? )?{date_pattern}(?:{_LENIENT_TIME})?\z"
            candidates.append(
                when(
                    cleaned.rlike(pattern),
                    regexp_replace(cleaned, pattern, replacement),
                )
            )
        return regexp_replace(coalesce(*candidates), r" (\d\d)\z", " 20$1")

    return let(
        let(regexp_replace(trim(as_column(text)), " +", " "), normalize_format),
        parse_date,
    )


def parse_free_form_date(text: Column | str) -> Column:
    """Parse a date with the standard parser, falling back to the hand-typed and then the lenient parser."""
    return coalesce(
        parse_date(text), parse_hand_typed_date(text), parse_lenient_date(text)
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, assuming UTC unless a zone is given. Other text returns null."""
    text = regexp_replace(
        trim(as_column(text)), r"\A(\d{4}-\d\d?-\d\d?)\z", "$1 0:00:00"
    )
    with_timezone = regexp_replace(
        regexp_replace(text, r"([ T]\d\d?:\d\d)\z", "$1:00"), r"([ T][\d:.]+)\z", "$1Z"
    )
    return when(
        text.rlike(r"\A\d{4}-\d\d?-\d\d?[ T]"), with_timezone.try_cast("timestamp")
    )


def parse_day_first(text: Column | str) -> Column:
    """Parse a numeric date in day, month, year order. Other text returns null."""
    return when(*_match_format(as_column(text), _DAY_FIRST_FORMAT)).try_cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def to_month_index(date: Column | str) -> Column:
    """Convert a date to a month index, where consecutive calendar months differ by one."""
    return year(date) * 12 + F.month(date) - 1


def month_index_to_date(month_index: Column | str) -> Column:
    """Return the first day of the month for an index produced by `to_month_index`."""
    month_index = as_column(month_index)
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))
