"""Lenient but exact numeric parsing: unparseable values become null, with or without ANSI mode.

A plain cast is not sufficient: it rejects ``12.0`` as an integer and accepts ``1d`` and ``inf`` as doubles.
"""

import re
import sys

from pyspark.sql import Column
from pyspark.sql.functions import expr

from skyweave.functions.text import WHITESPACE_CHARS, strip_sql

_EXPONENT_PATTERN = "([eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = rf"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT_PATTERN}"
_ZERO_PATTERN = rf"[+-]?(0++\.?0*+|\.0++){_EXPONENT_PATTERN}"
_MAX_19_DIGITS_PATTERN = rf"[+-]?[0.]*+([0-9]\.?){{1,19}}+[0.]*+{_EXPONENT_PATTERN}"
_PLAIN_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
_ZERO_FRACTION_SUFFIX = "." + "0" * 19


def is_decimal(text: str) -> bool:
    """Return whether a Python string is a valid decimal number."""
    return re.fullmatch(_DECIMAL_PATTERN, text.strip(WHITESPACE_CHARS)) is not None


def as_number(column: str) -> Column:
    """Parse a decimal in ASCII digits, with optional sign, decimal point and exponent, as a finite double."""
    value = f"try_cast({strip_sql(column)} AS double)"
    return expr(
        f"CASE WHEN {_matches_pattern_sql(column, _DECIMAL_PATTERN)} AND abs({value}) <= {sys.float_info.max} THEN {value} END"
    )


def as_integer(column: str) -> Column:
    """Parse a whole number that fits in 64 bits, in any decimal notation (``+12``, ``12.0``, ``1e3``).

    Such a number has at most 19 significant digits, so ``decimal(38,19)`` holds every candidate without rounding. The
    range is checked first so that extreme exponents never reach decimal arithmetic.
    """
    text = strip_sql(column)
    magnitude = f"abs(try_cast({text} AS double))"
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN cast({column} AS bigint)
            WHEN {_matches_pattern_sql(column, _ZERO_PATTERN)} THEN 0L
            WHEN {_matches_pattern_sql(column, _MAX_19_DIGITS_PATTERN)} AND {magnitude} >= 1 AND {magnitude} <= 1e19
                THEN try_cast(replace(string(try_cast({text} AS decimal(38,19))), '{_ZERO_FRACTION_SUFFIX}') AS bigint)
        END""")


def percentage(part: str, total: str) -> Column:
    """Compute ``100 * part / total`` in decimal arithmetic, rounded half up to two places (1 of 32 is 3.13)."""
    return expr(f"cast(try_divide(100.0 * {part}, {total}) AS decimal(5,2))")


def _matches_pattern_sql(column: str, pattern: str) -> str:
    """Return a SQL predicate that matches the column against ``pattern``, ignoring leading and trailing whitespace."""
    return rf"{column} RLIKE r'(?U)^\s*+{pattern}\s*+\z'"
