"""Feature construction and univariate feature scoring.

Polynomial terms are built as column expressions (products of array
elements), so expansion stays in generated code.  Univariate scores of every
candidate against the label come from one aggregate of co-moments.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.operators.clean import q
from tablemine.session import spread

MAX_LEVELS = 100


def monomials(n_features: int, degree: int, include_constant: bool = False) -> list[tuple[int, ...]]:
    """Index tuples of all monomials up to ``degree``: by degree, then lexicographic.

    For three features and degree 2: (), (0,), (1,), (2,), (0,0), (0,1), (0,2), (1,1), (1,2), (2,2).
    """
    out = [()] if include_constant else []
    for d in range(1, degree + 1):
        out.extend(itertools.combinations_with_replacement(range(n_features), d))
    return out


def monomial_column(values: Column, idx: tuple[int, ...]) -> Column:
    if not idx:
        return F.lit(1.0)
    term = values.getItem(idx[0])
    for i in idx[1:]:
        term = term * values.getItem(i)
    return term


def polynomial_terms(values: Column, n_features: int, degree: int, include_constant: bool = False) -> Column:
    """Array of every monomial of the array ``values`` up to ``degree``."""
    return F.array(*[monomial_column(values, m) for m in monomials(n_features, degree, include_constant)])


def feature_array(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Pack the listed numeric columns into one array<double> column."""
    return df.withColumn(out, F.array(*[q(c).cast("double") for c in cols]))


def indicator_columns(df: DataFrame, cols, max_levels: int = MAX_LEVELS) -> tuple[DataFrame, list[str]]:
    """One 0/1 indicator per distinct non-NULL value of each text column (``<col>_<value>``).

    The levels come from a distributed distinct; only their count per column is
    looked at first, and the levels themselves are collected only when every
    column has at most ``max_levels`` (otherwise an error).  A NULL category
    gives 0 in every indicator.
    """
    cols = list(cols)
    if not cols:
        return df, []
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("level")) for c in cols])
    levels_df = df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
    counts = {r["column"]: r["n"] for r in levels_df.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    too_many = [c for c, n in counts.items() if n > max_levels]
    if too_many:
        raise ValueError(f"more than {max_levels} levels in {too_many}")
    found: dict[str, list] = {c: [] for c in cols}
    for r in levels_df.collect():
        found[r["column"]].append(r["level"])
    new, names = {}, []
    for c in cols:
        for v in sorted(found[c]):
            name = f"{c}_{v}"
            new[name] = F.when(q(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            names.append(name)
    return df.withColumns(new), names


def f_scores(df: DataFrame, candidates, label: str) -> DataFrame:
    """Univariate F statistic of each candidate against the label.

    Per candidate, over rows where both are present: n, Pearson r and
    F = (n - 2) r^2 / (1 - r^2); F is 0 for a candidate constant there and NULL
    for a perfect fit or n < 3.  rank orders by r^2 descending, ties by name,
    NULL r last.  Every candidate has a row, also if there are no rows to score.
    The ranking window runs over one row per candidate.
    """
    candidates = list(candidates)
    y = q(label).cast("double")
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), q(c).cast("double").alias("x"), y.alias("y"))
                      for i, c in enumerate(candidates)])
    # One row without values per candidate, so each has a result even if the table is empty.
    every = df.sparkSession.range(len(candidates)).select(F.col("id").cast("int").alias("i"))
    long = spread(df.select(F.inline(pairs))).unionByName(every, allowMissingColumns=True)
    mom = long.groupBy("i").agg(F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    f = (F.when(n < 3, F.lit(None).cast("double"))
         .when(sxx == 0, F.lit(0.0))
         .when(F.abs(r) >= 1.0, F.lit(None).cast("double"))
         .otherwise((n - 2) * r * r / (F.lit(1.0) - r * r)))
    names = F.array(*[F.lit(c) for c in candidates])
    scores = mom.select(F.element_at(names, F.col("i") + 1).alias("feature"), n.cast("long").alias("n"),
                        r.alias("r"), f.alias("f_score"))
    w = Window.orderBy(F.when(F.col("r").isNull(), 1).otherwise(0), (F.col("r") * F.col("r")).desc(),
                       F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w))


def select_k_best(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-ranked candidates of ``f_scores``."""
    return scores.where(F.col("rank") <= k)


def assemble_features(df: DataFrame, label: str, features=None, exclude=(), out: str = "features",
                      keep=()) -> DataFrame:
    """``keep..., features (array<double>), label``: the listed predictors, or every numeric
    column other than the label and ``exclude``, packed in column order."""
    if features is None:
        features = [f.name for f in df.schema.fields
                    if isinstance(f.dataType, T.NumericType) and f.name != label and f.name not in exclude]
    missing = [c for c in [*features, label] if c not in df.columns]
    if missing:
        raise ValueError(f"columns are absent: {missing}")
    return df.select(*[q(k) for k in keep], F.array(*[q(c).cast("double") for c in features]).alias(out),
                     q(label).cast("double").alias(label))


def one_hot(df: DataFrame, cols=None, max_levels: int = MAX_LEVELS, keep=()) -> tuple[DataFrame, list[str]]:
    """Replace each text column (or the listed ones, ``keep`` excepted) by 0/1 indicators named
    ``<col>_<value>``; levels sorted, none dropped, NULL gives all zeros."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keep]
    out, names = indicator_columns(df, cols, max_levels)
    return out.drop(*cols), names
