"""Parsing numbers stored as text.

The indicator tables hold numbers as text with '..' for missing, and counts with
thousands separators.  All parsing is regular-expression matching followed by a
safe cast, so it never raises under ANSI mode and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction; white space may surround it.
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# Digits with ',' between groups of three, or plain digits.
GROUPED_PATTERN = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """Text to double: a plain decimal gives its value; '..', empty or other text gives NULL."""
    # White space around the number is left to the pattern and the cast: replacing it in every cell costs far more.
    return F.when(_col(c).rlike(DECIMAL_PATTERN), _col(c).try_cast("double"))


def parse_grouped(c) -> Column:
    """Text with thousands separators to double: '1,200' and '1200' give 1200.0."""
    t = strip_space(c)
    return F.when(t.rlike(GROUPED_PATTERN), F.regexp_replace(t, ",", "").try_cast("double"))


def is_missing(c, data_type: str) -> Column:
    """NULL, or NaN for floating-point columns (isnan is only applied where it is defined)."""
    col = _col(c)
    if data_type in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()
