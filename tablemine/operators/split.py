"""Repeatable row splits that depend neither on partitioning nor on row order.

A row's side or fold is a function of its key alone: the first 8 hex digits of
MD5('<prefix><key>') read as an unsigned integer and divided by 2^32.  Rows
that share a key always land together, reruns agree, and the same rule can be
written in SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemine.operators.series import with_positions


def hash_unit(key: str | Column, prefix: str) -> Column:
    """A number in [0, 1) derived from ``prefix`` followed by the key text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(prefix), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "is_test", exact: bool = False) -> DataFrame:
    """Mark test rows: hash unit of '<seed>:<key>' below ``test_size``.

    With ``exact``, rows are ranked by that hash (then the key) and exactly
    ceil(test_size * n) come first; rows sharing a key may then be split.
    """
    u = hash_unit(key, f"{seed}:")
    if not exact:
        return df.withColumn(out, u < F.lit(test_size))
    n = df.count()
    cut = math.ceil(test_size * n)
    ranked = with_positions(df.withColumn("__u", u), [F.col("__u").asc(), F.col(key).asc_nulls_first()], "__pos")
    return ranked.withColumn(out, F.col("__pos") < F.lit(cut)).drop("__u", "__pos")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, out: str = "fold",
                 shuffle: bool = True, order_by=None) -> DataFrame:
    """Fold number floor(k * hash unit of 'fold<seed>:<key>'), 0 to k - 1.

    With ``shuffle=False`` the rows in ``order_by`` order are cut into k
    contiguous runs of nearly equal size instead.
    """
    if shuffle:
        return df.withColumn(out, F.floor(F.lit(float(k)) * hash_unit(key, f"fold{seed}:")).cast("int"))
    n = df.count()
    ranked = with_positions(df, order_by or [key], "__pos")
    return ranked.withColumn(out, F.floor(F.col("__pos") * F.lit(k) / F.lit(max(n, 1))).cast("int")).drop("__pos")

