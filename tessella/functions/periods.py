"""Period labels and dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix meanings of year labels such as ``2023p``; case matters.
DEFAULT_SUFFIXES = {"": "final", "p": "provisional", "pr": "preliminary"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(label, suffixes: dict[str, str] | None = None,
                 first_year: int = 2000, last_year: int = 2035) -> Column:
    """Split a label like ``2023p`` into ``struct(year, status)``.

    The label (trimmed) must be four digits followed by one of the known
    suffixes; the year must lie in ``[first_year, last_year]``. Anything else
    gives a NULL year and status.
    """
    suffixes = DEFAULT_SUFFIXES if suffixes is None else suffixes
    text = F.trim(_col(label))
    digits = F.regexp_extract(text, r"^([0-9]{4})(.*)$", 1)
    rest = F.regexp_extract(text, r"^([0-9]{4})(.*)$", 2)
    year = F.when(digits != "", digits.cast("int"))
    status = F.lit(None).cast("string")
    for suffix, name in sorted(suffixes.items(), key=lambda kv: -len(kv[0])):
        status = F.when(rest == suffix, F.lit(name)).otherwise(status)
    ok = year.between(first_year, last_year) & status.isNotNull()
    return F.struct(F.when(ok, year).alias("year"), F.when(ok, status).alias("status"))


def dmy_date(text, strict: bool = True) -> Column:
    """``DD/MM/YYYY`` text to a date; NULL unless the text has three ``/`` parts.

    With ``strict`` an impossible three-part date (``31/02/2020``) raises an
    error at run time instead of turning into NULL.
    """
    t = F.trim(_col(text))
    three = F.size(F.split(t, "/")) == 3
    parsed = F.try_to_timestamp(t, F.lit("d/M/yyyy")).cast("date")
    if strict:
        parsed = F.when(parsed.isNull(),
                        F.raise_error(F.concat(F.lit("impossible date: "), t)).cast("date")).otherwise(parsed)
    return F.when(three, parsed)


def year_from_iso(text) -> Column:
    """The year of an ISO date text, from its first four characters."""
    return F.substring(_col(text), 1, 4).try_cast("int")
