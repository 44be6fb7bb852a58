"""Distinguish dates from numbers in Excel workbooks, where both are stored as numbers and differ only in format."""

import re
import sys
from datetime import datetime, timedelta
from xml.etree import ElementTree

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ids of Excel's built-in date and time-of-day formats.
_BUILT_IN_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)


class CellFormats:
    """Formats numeric cells using a workbook's date system and its styles part, if present."""

    def __init__(
        self, workbook: ElementTree.Element, styles: ElementTree.Element | None
    ) -> None:
        styles = ElementTree.Element("styleSheet") if styles is None else styles
        codes = {
            entry.get("numFmtId"): entry.get("formatCode", "")
            for entry in styles.iterfind("{*}numFmts/*")
        }
        format_ids = [
            style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        self._date_styles = {
            str(style_index)
            for style_index, format_id in enumerate(format_ids)
            if (
                _is_date_format(codes[format_id])
                if format_id in codes
                else int(format_id) in _BUILT_IN_DATE_FORMAT_IDS
            )
        }
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iterfind("{*}workbookPr")
        )

    def text(self, raw_value: str, style_index: str) -> str | None:
        """Format a numeric cell as `2021-03-05`, as `2021-03-05 14:30:00` to the nearest second, or as a number.

        Integers are formatted without a fraction or exponent. Invalid date serial numbers return None.
        """
        number = float(raw_value)
        if style_index not in self._date_styles:
            return (
                str(int(number))
                if number.is_integer() and 0 < abs(number) < 2**53
                else raw_value
            )
        # Excel's 1900 date system includes the nonexistent 29 February 1900 (serial 60).
        if number < 0 or (not self._from_1904 and 60 <= number < 61):
            return None
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if number < 60 else 30)
        )
        try:
            return str(epoch + timedelta(seconds=round(number * 86_400))).removesuffix(
                " 00:00:00"
            )
        except OverflowError:
            return None


def _is_date_format(format_code: str) -> bool:
    """Return whether a format code shows a date or time. Durations such as `[h]:mm` are treated as numbers."""
    stripped_code = _LITERAL_PATTERN.sub("", format_code).lower()
    return "[" not in stripped_code and any(
        letter in stripped_code for letter in "ymdhs"
    )
