"""Reading numbers written as text under a national dialect.

Two dialects occur in the sources. With a *decimal comma* spaces are removed
and ``,`` becomes ``.`` so ``1 234,5`` is 1234.5 while ``1.234,5`` is unreadable.
With a *thousands comma* the commas are removed, so ``1,5`` reads as 15. In both
the remaining text must be a plain signed decimal number; anything else is NULL.
Spark's ``try_cast`` alone would accept ``1d`` or ``NaN``, hence the shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a plain signed decimal number.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Named missing-value tokens of each dialect.
DECIMAL_COMMA_MISSING = ["", "-", "--", "..", "...", "n.d.", "X", "x"]
THOUSANDS_COMMA_MISSING = ["", "NA", "n.d.", "nd", "n/d", "-", "..."]

DECIMAL_COMMA = "decimal_comma"
THOUSANDS_COMMA = "thousands_comma"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_double(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def decimal_comma_number(text) -> Column:
    """Decimal-comma text to double: drop spaces, ``,`` -> ``.``, then a plain number or NULL."""
    t = F.regexp_replace(F.regexp_replace(_col(text), r"\s", ""), ",", ".")
    return _plain_double(t)


def thousands_comma_number(text) -> Column:
    """Thousands-comma text to double: trim, drop ``,``, then a plain number or NULL."""
    t = F.regexp_replace(F.trim(_col(text)), ",", "")
    return _plain_double(t)


def clean_number(text, dialect: str = DECIMAL_COMMA) -> Column:
    """Dispatch on the dialect name."""
    if dialect == DECIMAL_COMMA:
        return decimal_comma_number(text)
    if dialect == THOUSANDS_COMMA:
        return thousands_comma_number(text)
    raise ValueError(f"unknown number dialect {dialect!r}")


def truncated_int(text, default=None, dtype: str = "int") -> Column:
    """Text read as a number (surrounding spaces ignored) and truncated toward zero.

    ``3.9`` gives 3 and ``07`` gives 7. Unreadable text or NULL gives ``default``.
    The number is read through double because ``try_cast('3.0' AS INT)`` is NULL.
    """
    t = F.trim(_col(text))
    number = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    as_int = number.try_cast(dtype)
    if default is None:
        return as_int
    return F.coalesce(as_int, F.lit(default).cast(dtype))


def ratio(numerator, denominator, scale: float = 1.0, digits: int = 3) -> Column:
    """``round(scale * numerator / denominator, digits)``; NULL for a missing part or a zero denominator."""
    n, d = _col(numerator), _col(denominator)
    return F.round(F.lit(scale) * F.try_divide(n, F.when(d != 0, d)), digits)


def complement_share(share, whole: float = 100.0) -> Column:
    """The complementary share ``whole - share`` (NULL stays NULL)."""
    return F.lit(whole) - _col(share)
