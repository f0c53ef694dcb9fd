"""Column expressions shared by the operators; all run inside the JVM."""

from tessella.functions.codes import code_prefix, pad_code
from tessella.functions.numbers import (
    DECIMAL_COMMA,
    THOUSANDS_COMMA,
    clean_number,
    decimal_comma_number,
    truncated_int,
)
from tessella.functions.periods import dmy_date, period_label, year_from_iso

__all__ = [
    "DECIMAL_COMMA", "THOUSANDS_COMMA", "clean_number", "code_prefix", "decimal_comma_number",
    "dmy_date", "pad_code", "period_label", "truncated_int", "year_from_iso",
]
