"""Row-wise arithmetic over several columns, as single generated expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def product(cols) -> Column:
    """Product of the columns as doubles; NULL if any is NULL."""
    return reduce(lambda a, b: a * b, [F.col(c).cast("double") for c in cols])


def strict_mean(cols) -> Column:
    """Sum of the columns divided by their number; NULL if any is NULL."""
    total = reduce(lambda a, b: a + b, [F.col(c).cast("double") for c in cols])
    return total / F.lit(float(len(cols)))


def present_count(cols) -> Column:
    """How many of the columns are non-NULL, as int."""
    return reduce(lambda a, b: a + b,
                  [F.col(c).isNotNull().cast("int") for c in cols])


def skip_mean(cols) -> Column:
    """Mean of the non-NULL columns; NULL if none is present."""
    total = reduce(lambda a, b: a + b,
                   [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return F.try_divide(total, present_count(cols).cast("double"))


def log1p_safe(c) -> Column:
    """ln(x + 1); NULL for NULL or x <= -1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > -1.0, F.log1p(col))


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero, from the shortest decimal that reads back as the double.

    So 1.005 gives 1.01, though the stored double is slightly less.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("double"), digits)
