"""Pearson correlation matrices in one pass.

Every task computes the co-moments of all column pairs of its rows as matrix products, with gaps masked, and
emits one small row per pair.  Adding these up is exact for any split of the rows, because each task's means
travel along.  The shuffle is k(k+1)/2 rows per task whatever the data size.  ``try_divide`` turns a constant
column into NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemine.operators.clean import q
from tablemine.session import spread

_MOMENTS = ("i int, j int, n double, ma double, mb double, saa double, sbb double, sab double, "
            "a0 double, a1 double, b0 double, b1 double")


def _task_moments(k: int):
    """Per task and pair of the ``k`` columns, over rows with both values: their number, the means ``ma`` and ``mb``,
    the centred sums ``saa``, ``sbb`` and ``sab``, and the smallest and greatest value of each side.

    The returned function is self-contained, so executors need nothing from this package.
    """
    def run(frames):
        import numpy as np
        import pandas as pd

        def ratio(a, b):
            return np.divide(a, b, out=np.zeros((k, k)), where=b > 0)

        def moments(x):
            # Entry (i, j) of each matrix is about column i over the rows that hold column j too.
            there = ~np.isnan(x)
            low = np.array([np.where(there[:, [j]], np.where(there, x, np.inf), np.inf).min(axis=0) for j in range(k)]).T
            high = np.array([np.where(there[:, [j]], np.where(there, x, -np.inf), -np.inf).max(axis=0) for j in range(k)]).T
            centre = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
            mask, x = there.astype(float), np.where(there, x - centre, 0)
            n = mask.T @ mask
            m = ratio(x.T @ mask, n)
            return n, m + centre[:, None], (x * x).T @ mask - n * m * m, x.T @ x - n * m * m.T, low, high

        def added(one, other):
            (n0, m0, s0, p0, low0, high0), (n1, m1, s1, p1, low1, high1) = one, other
            n = n0 + n1
            step = np.where((n0 > 0) & (n1 > 0), m1 - m0, 0)
            share = ratio(n0 * n1, n)
            return (n, np.where(n0 > 0, m0 + step * ratio(n1, n), m1), s0 + s1 + step * step * share,
                    p0 + p1 + step * step.T * share, np.minimum(low0, low1), np.maximum(high0, high1))

        total = None
        for frame in frames:
            if len(frame):
                now = moments(frame.to_numpy(dtype=float, na_value=np.nan))
                total = now if total is None else added(total, now)
        if total is not None:
            n, m, s, p, low, high = total
            i, j = np.triu_indices(k)
            yield pd.DataFrame({"i": i, "j": j, "n": n[i, j], "ma": m[i, j], "mb": m[j, i], "saa": s[i, j], "sbb": s[j, i],
                                "sab": p[i, j], "a0": low[i, j], "a1": high[i, j], "b0": low[j, i], "b1": high[j, i]})

    return run


def _pair_moments(df: DataFrame, cols, zero_fill: bool) -> DataFrame:
    """``(i, j, n, sxy, sxx, syy)`` for every pair of columns with i <= j, also if there are no rows.

    The sum of squares of a constant side is exactly 0.
    """
    vals = []
    for i, c in enumerate(cols):
        v = q(c).cast("double")
        v = F.when(~F.isnan(v), v)
        vals.append((F.coalesce(v, F.lit(0.0)) if zero_fill else v).alias(f"__c{i}"))
    parts = spread(df.select(*vals)).mapInPandas(_task_moments(len(cols)), _MOMENTS)
    every = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(0.0).alias("n"))
                      for i in range(len(cols)) for j in range(i, len(cols))])
    parts = parts.unionByName(df.sparkSession.range(1).select(F.inline(every)), allowMissingColumns=True)
    pair = Window.partitionBy("i", "j")

    def from_mean(m: str) -> F.Column:
        return F.coalesce(F.col(m) - F.try_divide(F.sum(F.col("n") * F.col(m)).over(pair), F.sum("n").over(pair)), F.lit(0.0))

    parts = parts.withColumns({"da": from_mean("ma"), "db": from_mean("mb")})

    def total(s: str, a: str, b: str) -> F.Column:
        return F.sum(F.coalesce(s, F.lit(0.0)) + F.col("n") * F.col(a) * F.col(b))

    return parts.groupBy("i", "j").agg(
        F.sum("n").cast("long").alias("n"), total("sab", "da", "db").alias("sxy"),
        F.when(F.min("a0") < F.max("a1"), total("saa", "da", "da")).otherwise(0.0).alias("sxx"),
        F.when(F.min("b0") < F.max("b1"), total("sbb", "db", "db")).otherwise(0.0).alias("syy"))


def _ordered(moments: DataFrame, cols) -> DataFrame:
    """Both orders of every pair, with r = sxy / sqrt(sxx * syy) (NULL when a side is constant)."""
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    names = F.array(*[F.lit(c) for c in cols])
    both = moments.select(F.explode(F.array(
        F.struct(F.col("i").alias("x"), F.col("j").alias("y"), F.col("n"), r.alias("r")),
        F.struct(F.col("j").alias("x"), F.col("i").alias("y"), F.col("n"), r.alias("r")))).alias("s"))
    both = both.select("s.*").dropDuplicates(["x", "y"])
    return both.select(F.element_at(names, F.col("x") + 1).alias("col_a"),
                       F.element_at(names, F.col("y") + 1).alias("col_b"),
                       F.col("n").cast("long").alias("n"), "r", "x", "y")


def corr_pairs(df: DataFrame, cols, zero_fill: bool = False) -> DataFrame:
    """``(col_a, col_b, n, r)`` for every ordered pair, diagonal included.

    By default r is taken over rows where both values exist; with
    ``zero_fill`` every NULL counts as 0 and all rows take part.  r is NULL
    when fewer than two rows take part or a side is constant there.
    """
    cols = list(cols)
    return _ordered(_pair_moments(df, cols, zero_fill), cols).select("col_a", "col_b", "n", "r")


def corr_square(df: DataFrame, cols, name_col: str = "row_name") -> DataFrame:
    """The pairwise-complete matrix as one row per column with one value per column."""
    cols = list(cols)
    long = _ordered(_pair_moments(df, cols, False), cols)
    wide = long.groupBy("x").pivot("y", list(range(len(cols)))).agg(F.first("r"))
    names = F.array(*[F.lit(c) for c in cols])
    return wide.select(F.element_at(names, F.col("x") + 1).alias(name_col),
                       *[F.col(str(j)).alias(c) for j, c in enumerate(cols)])
