"""Text categories as sparse 0/1 indicators, for any number of distinct values.

The distinct values get their numbers in a table of their own, which is sorted by the whole cluster and joined back; no
value list reaches the driver, and a row holds only the numbers of its own indicators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemine.operators.series import with_positions


def number_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(number, category, value)`` for every distinct value, numbered from 0 by category as listed, then by code points."""
    levels = reduce(DataFrame.unionByName, [
        df.where(F.col(c).isNotNull()).select(F.lit(k).alias("place"), F.lit(c).alias("category"), F.col(c).alias("value")).distinct()
        for k, c in enumerate(columns)])
    return with_positions(levels, ["place", "value"], "number").select("number", "category", "value")


def encode_categories(df: DataFrame, columns: list[str], levels: DataFrame) -> DataFrame:
    """``df`` without the categories but with ``size``, the number of indicators, and ``indices``, those that are 1.

    ``levels`` comes from ``number_levels``.  A null, or a value that isn't among the levels, has no indicator.
    """
    for k, c in enumerate(columns):
        own = levels.where(F.col("category") == c).select(F.col("value").alias(c), F.col("number").alias(f"__{k}"))
        df = df.join(own, c, "left")
    size = levels.count()
    return df.withColumns({"size": F.lit(size).cast("long"), "indices": F.array_compact(F.array(*[f"__{k}" for k in range(len(columns))]))}
                          ).drop(*columns, *(f"__{k}" for k in range(len(columns))))
