"""Parsing, validation and yyyyMMdd keys for Gregorian dates in the years 1000 to 9999.

Columns are passed by name. Results are independent of the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_replace, when

from reelstar.functions.text import null_unless_matches

ISO_DATE_FORMAT = "yyyy-MM-dd"

_PART_PATTERNS = {
    "yyyy": "(?<year>[1-9][0-9]{3})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}


def parse_date(text_col: str, extra_formats: Sequence[str] = ()) -> Column:
    """Strictly parse `text_col` as a date, returning null if it is invalid.

    `yyyy-MM-dd` is always accepted. Extra formats combine `yyyy`, `MM` and `dd` with any separators,
    such as `MM/dd/yyyy`, and are tried in order.
    """
    candidates = [null_unless_matches(text_col, _format_to_regex(ISO_DATE_FORMAT))]
    for date_format in extra_formats:
        pattern = _format_to_regex(date_format)
        candidates.append(
            regexp_replace(
                null_unless_matches(text_col, pattern),
                pattern,
                "${year}-${month}-${day}",
            )
        )
    return coalesce(*(candidate.try_cast("date") for candidate in candidates))


def date_key(date_col: str) -> Column:
    """Convert a date to its integer yyyyMMdd key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def is_valid_date_key(key_col: str) -> Column:
    """Check whether a yyyyMMdd key is a valid calendar date."""
    year, month, day = _split_date_key(key_col)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    days_in_month = f"IF({month} = 2, IF({is_leap_year}, 29, 28), IF({month} IN (4, 6, 9, 11), 30, 31))"
    return expr(
        f"{key_col} >= 10000101 AND {key_col} <= 99991231"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key to a date, returning null if the key is invalid."""
    year, month, day = _split_date_key(key_col)
    return when(is_valid_date_key(key_col), expr(f"make_date({year}, {month}, {day})"))


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date. The year is the calendar year, but the week is the ISO 8601 week."""
    return {
        "year": expr(f"smallint(year({date_col}))"),
        "quarter": expr(f"tinyint(quarter({date_col}))"),
        "month": expr(f"tinyint(month({date_col}))"),
        "day": expr(f"tinyint(day({date_col}))"),
        "week_of_year": expr(f"tinyint(weekofyear({date_col}))"),
    }


def _split_date_key(key_col: str) -> tuple[str, str, str]:
    return (
        f"int({key_col} div 10000)",
        f"int({key_col} div 100 % 100)",
        f"int({key_col} % 100)",
    )


def _format_to_regex(date_format: str) -> str:
    tokens = re.split("(yyyy|MM|dd)", date_format)
    if sorted(tokens[1::2]) != sorted(_PART_PATTERNS):
        raise ValueError(
            f"A date spelling needs yyyy, MM and dd once each, got {date_format!r}"
        )
    return "".join(_PART_PATTERNS.get(token) or re.escape(token) for token in tokens)
