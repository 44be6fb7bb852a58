from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import get_executed_plan, collect_rows
from tillroll.functions.dates import (
    parse_date,
    parse_free_form_date,
    parse_hand_typed_date,
    parse_utc_timestamp,
)

STANDARD_DATES = {
    "2025/01/01": date(2025, 1, 1),
    "01/2/2025": date(2025, 1, 2),
    "5/8/2022": date(2022, 5, 8),
    "21/8/2022": date(2022, 8, 21),
    "12-13-2022": date(2022, 12, 13),
    "20240229": date(2024, 2, 29),
    "  2021-3-5t7:08:09 ": date(2021, 3, 5),
    "05-MAR-2021": date(2021, 3, 5),
    "september 9, 0001 23:59": date(1, 9, 9),
    "10 October 1582": date(1582, 10, 10),
}
HAND_TYPED_DATES = {
    "Fri 5 Mar 2021": date(2021, 3, 5),
    "FRIDAY, March 5th, 2021": date(2021, 3, 5),
    "Sat, 21st of Aug. 21 1:05 pm": date(2021, 8, 21),
    "1st of August 2021": date(2021, 8, 1),
    "3/5/99": date(2099, 3, 5),
    "21.8.2022": date(2022, 8, 21),
    "2021.01.12": date(2021, 1, 12),
    "1-Apr-21": date(2021, 4, 1),
    "2021-01-09T23:40:00-09:00": date(2021, 1, 9),
    "2021-01-07T08:39:00Z": date(2021, 1, 7),
}
INVALID_DATES = [
    *(None, "", " ", "n/a", "March 2021", "2022/1-5", "٢٠٢١-١-١"),
    *("2023-02-29", "13/13/2022", "31 Apr 2022", "1/1/0000"),
]


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def parse_values(spark, parser, values):
    return dict(
        collect_rows(create_text_df(spark, values).select("text", parser("text")))
    )


def test_parse_date_accepts_standard_formats_and_returns_null_otherwise(spark):
    expected = STANDARD_DATES | dict.fromkeys([*HAND_TYPED_DATES, *INVALID_DATES])
    assert parse_values(spark, parse_date, expected) == expected


def test_parses_hand_typed_dates_without_inferring_missing_parts(spark):
    expected = STANDARD_DATES | HAND_TYPED_DATES | dict.fromkeys(INVALID_DATES)
    assert parse_values(spark, parse_hand_typed_date, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(min_value=date(1000, 1, 1)), min_size=50, max_size=50))
def test_dates_round_trip_through_standard_formats(spark, days):
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d 9:30",
        "%Y%m%d",
        "%m/%d/%Y",
        "%m-%d-%Y",
        "%d %B %Y",
        "%d-%b-%Y",
        "%B %d, %Y",
    ]
    expected = {
        day.strftime(fmt): day
        for day in days
        for fmt in formats + ["%d/%m/%Y"] * (day.day > 12)
    }
    assert parse_values(spark, parse_date, expected) == expected


def test_strict_mode_raises_only_on_non_empty_invalid_dates(spark):
    def parse_strict(text):
        return parse_date(text, strict=True)

    assert parse_values(spark, parse_strict, [None, "", "1/2/2021"]) == {
        None: None,
        "": None,
        "1/2/2021": date(2021, 1, 2),
    }
    with pytest.raises(Exception, match="Unreadable date: '2023-02-29'"):
        parse_values(spark, parse_strict, ["2023-02-29"])


def test_parsing_uses_no_python_udfs(spark):
    assert "Python" not in get_executed_plan(
        create_text_df(spark, ["1/2/21"]).select(parse_free_form_date("text"))
    )


def test_free_form_parser_maps_two_digit_years_to_2000s_and_rejects_partial_dates(
    spark,
):
    fifth_of_march = [
        *(
            "Mar-05-21",
            "5/Mar/2021",
            " 5.  March 2021",
            "2021 March 5th",
            "05MAR2021",
            "5Mar21",
            "2021 3 5",
        ),
        *(
            "3 5 2021",
            "Mon, March 5, 2021 at 2:30 PM",
            "2021-03-05 23:30:07.250 -0800",
            "3/5/2021T0:00utc",
        ),
    ]
    free_form_dates = dict.fromkeys(fifth_of_march, date(2021, 3, 5)) | {
        "21 8 2022": date(2022, 8, 21)
    }
    free_form_dates |= {
        f"Sept 5 {year}": date(2000 + year, 9, 5) for year in (21, 76, 77, 99)
    }
    unparseable = [
        "Sept 5",
        "today",
        "10:30",
        "1 2 3",
        "32/1/21",
        "Sept 31 2021",
        "Mar 5 0000",
        "2021 3-5",
        "Marc 5 21",
    ]
    expected = (
        STANDARD_DATES
        | HAND_TYPED_DATES
        | free_form_dates
        | dict.fromkeys([*INVALID_DATES, *unparseable])
    )
    assert parse_values(spark, parse_free_form_date, expected) == expected


def test_timestamps_without_time_zone_default_to_utc(spark):
    noon = dict.fromkeys(
        ["2021-03-05 12:00", "2021-03-05T12:00:00.0", "2021-03-05 14:00:00+02:00"], 12
    )
    expected = {
        text: datetime(2021, 3, 5, hour, tzinfo=UTC)
        for text, hour in (noon | {"2021-03-05": 0}).items()
    }
    expected |= dict.fromkeys(["12:00", "now", "44260.5"])
    assert parse_values(spark, parse_utc_timestamp, expected) == expected
