"""Means and percentages of integers with exact half-up rounding.

Floating-point division rounds ties such as 829 / 800 incorrectly, and rankings are sorted by the
rounded value, so rounding uses integer arithmetic. Arguments are SQL expressions that evaluate to
non-negative integers, such as a column name or `sum(rating_value)`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def mean(total: str, count: str) -> Column:
    """Return `total / count` rounded to four decimal places, or null if `count` is zero."""
    return expr(f"{_basis_points_sql(total, count)} / 10000D")


def percentage(part: str, total: str) -> Column:
    """Return `100 * part / total` rounded to two decimal places, or null if `total` is zero."""
    return expr(f"{_basis_points_sql(part, total)} / 100D")


def _basis_points_sql(numerator: str, denominator: str) -> str:
    # Scale only the remainder before dividing, so that large sums do not overflow 64 bits.
    num = f"bigint({numerator})"
    denom = f"nullif(bigint({denominator}), 0)"
    return f"({num} div {denom} * 10000 + ({num} % {denom} * 20000 + {denom}) div (2 * {denom}))"
