"""Strict parsing of raw text. Invalid values become null, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    collate,
    lit,
    regexp_replace,
    rlike,
    rtrim,
    when,
)

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# All Latin-1 whitespace characters.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return `text` if it fully matches `pattern`, otherwise null."""
    value = col(text) if isinstance(text, str) else text
    return when(matches(value, pattern), value)


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign and padding as a bigint. Accepts `+3` and `007`, but not `3.0`."""
    padding = f"[{WHITE_SPACE}]*+"
    return when(matches(text, f"{padding}[+-]?[0-9]++{padding}"), strip(text)).try_cast(
        "bigint"
    )


def title_collation_key(title: Column | str) -> Column:
    """Return the warehouse's comparison key for a title, which ignores case, accents and trailing spaces."""
    return collate(rtrim(title), "UNICODE_CI_AI")


def natural_sort_key(name: Column | str) -> Column:
    """Return a sort key that orders embedded numbers numerically, so `part-9` precedes `part-10`."""
    padded = regexp_replace(name, "([0-9]+)", "0" * 20 + "$1")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")
