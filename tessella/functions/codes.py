"""Classification codes: zero padding and ancestor prefixes.

Codes are text and leading zeros matter. Spark's ``lpad`` truncates a value
longer than the width, so padding is guarded on the length: a longer code is
kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(code, width: int) -> Column:
    """Left-pad ``code`` with ``0`` to ``width``; longer codes and NULL pass through."""
    c = _col(code)
    return F.when(F.length(c) <= width, F.lpad(c, width, "0")).otherwise(c)


def code_prefix(code, length: int) -> Column:
    """The first ``length`` characters of a (padded) code; NULL stays NULL."""
    return F.substring(_col(code), 1, length)
