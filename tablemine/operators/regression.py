"""Least squares, ridge and lasso with an unpenalised intercept, fitted from
per-fold R factors (tall-skinny QR).

One pass over the rows computes, for every key (a cross-validation fold, the
training rows or the test rows), the R factor of ``A = [1, T - c, y - c_y]``
where ``T`` holds the model terms (e.g. all monomials up to degree 3) and
``c`` are the column means.  Each partition factors its own rows with NumPy,
shifted by means of its own; the factors are merged in a tree of bounded fan-in,
so no task ever holds more than a bounded stack of small matrices, and only one
(q x q) factor per key reaches the driver.

From those factors, exactly and without another pass:

* any subset of terms (a lower polynomial degree) is a subset of columns;
* the rows of several keys combine by stacking their factors and factoring
  again (training rows of a fold = every other fold);
* the ridge solution for any penalty is a small least-squares problem with
  penalty rows appended, solved by QR/SVD (conditioning is not squared as it
  would be with normal equations);
* the squared error of any coefficient vector on any key is ``||R_k v||^2``.

So a whole grid search (degrees x penalties x folds) costs one distributed
pass.  Shifting the term columns by constants is an exact reparametrisation:
it only moves the intercept, never the penalised weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.operators.features import monomial_column, monomials
from tablemine.session import cut_lineage, spread

TREE_FAN_IN = 64


def _reshift(r: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The R factor of ``[1, X - new]`` from that of ``[1, X - old]``."""
    move = np.eye(len(old) + 1)
    move[0, 1:] = old - new
    return r @ move


def _stack_factors(blocks: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge ``(rows, R factor, shift)`` blocks into one whose shift is the mean of all their rows."""
    n = sum(rows for rows, _, _ in blocks)
    # The first row of a factor holds the column sums, divided by the root of the row count.
    shift = sum(rows / n * (c + r[0, 1:] / r[0, 0]) for rows, r, c in blocks)
    return n, np.linalg.qr(np.vstack([_reshift(r, c, shift) for _, r, c in blocks]), mode="r"), shift


def _partition_factors():
    """mapInPandas body: per key, the R factor of this partition's rows (self-contained)."""
    def run(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby("__key", sort=False):
                x = np.column_stack([np.vstack(part["__t"].to_numpy()).astype(float), part["__y"].to_numpy(float)])
                # Any constant shift is exact; it only has to be near the data, and merging moves it to the mean.
                r0, n0, c = acc.get(key) or (np.zeros((0, x.shape[1] + 1)), 0, x.mean(axis=0))
                a = np.vstack([r0, np.column_stack([np.ones(len(part)), x - c])])
                acc[key] = (np.linalg.qr(a, mode="r"), n0 + len(part), c)
        rows = [(int(k), int(pid), int(n), int(r.shape[0]), r.ravel().tolist(), c.tolist()) for k, (r, n, c) in acc.items()]
        yield pd.DataFrame(rows, columns=["__key", "__part", "__n", "__rows", "__r", "__c"])
    return run


def _merge_factors(q: int):
    """applyInPandas body: stack a group's factors and factor again (self-contained)."""
    def run(pdf):
        import numpy as np
        import pandas as pd
        n, r, c = _stack_factors([(int(n), np.asarray(r, dtype=float).reshape(int(m), q), np.asarray(c, dtype=float))
                         for n, m, r, c in zip(pdf["__n"], pdf["__rows"], pdf["__r"], pdf["__c"])])
        return pd.DataFrame([(int(pdf["__key"].iloc[0]), int(pdf["__part"].iloc[0]), n, int(r.shape[0]), r.ravel().tolist(), c.tolist())],
                            columns=["__key", "__part", "__n", "__rows", "__r", "__c"])
    return run


_FACTOR_SCHEMA = T.StructType([
    T.StructField("__key", T.IntegerType()), T.StructField("__part", T.IntegerType()),
    T.StructField("__n", T.LongType()), T.StructField("__rows", T.IntegerType()),
    T.StructField("__r", T.ArrayType(T.DoubleType())), T.StructField("__c", T.ArrayType(T.DoubleType()))])


@dataclass
class Factors:
    """Per-key R factors of ``[1, T - shift, y - yshift]`` and the key row counts."""
    r: dict[int, np.ndarray]
    n: dict[int, int]
    shift: np.ndarray
    yshift: float
    terms: list[tuple[int, ...]] = field(default_factory=list)

    @property
    def p(self) -> int:
        return len(self.shift)

    def combined(self, keys) -> np.ndarray:
        blocks = [self.r[k] for k in keys if k in self.r]
        if not blocks:
            return np.zeros((0, self.p + 2))
        return np.linalg.qr(np.vstack(blocks), mode="r")

    def count(self, keys) -> int:
        return sum(self.n.get(k, 0) for k in keys)


def term_frame(df: DataFrame, features: str, n_features: int, degree: int, label: str, key: F.Column) -> DataFrame:
    """Rows of ``(__key, __t, __y)``: all monomials up to ``degree`` of the feature array."""
    terms = F.array(*[monomial_column(F.col(features), m) for m in monomials(n_features, degree)])
    return df.select(key.cast("int").alias("__key"), terms.alias("__t"), F.col(label).cast("double").alias("__y"))


def compute_factors(df: DataFrame, features: str, n_features: int, degree: int, label: str,
                    key: F.Column, fan_in: int = TREE_FAN_IN) -> Factors:
    """One pass over the rows giving the R factor of every key, shifted by the means of all rows.

    The factors of at most ``fan_in`` partitions merge in one task; levels of merging are added until one factor
    per key is left.
    """
    rows = term_frame(df, features, n_features, degree, label, key)
    terms = monomials(n_features, degree)
    q = len(terms) + 2
    level = cut_lineage(spread(rows).mapInPandas(_partition_factors(), _FACTOR_SCHEMA))
    last = level.agg(F.max("__part")).first()[0] or 0
    while last >= fan_in:
        level = (level.withColumn("__part", F.floor(F.col("__part") / fan_in).cast("int"))
                 .groupBy("__key", "__part").applyInPandas(_merge_factors(q), _FACTOR_SCHEMA))
        last //= fan_in
    merged = {row["__key"]: (row["__n"], np.asarray(row["__r"], dtype=float).reshape(row["__rows"], q), np.asarray(row["__c"], dtype=float))
              for row in level.groupBy("__key").applyInPandas(_merge_factors(q), _FACTOR_SCHEMA).collect()}
    shift = _stack_factors(list(merged.values()))[2] if merged else np.zeros(q - 1)
    return Factors(r={k: _reshift(r, c, shift) for k, (_, r, c) in merged.items()}, n={k: n for k, (n, _, _) in merged.items()},
                   shift=shift[:-1], yshift=float(shift[-1]), terms=terms)


@dataclass
class LinearFit:
    """Intercept and weights in the original (unshifted) coordinates, plus the shifted solution."""
    intercept: float
    weights: np.ndarray
    columns: list[int]
    z: np.ndarray


def _columns(f: Factors, subset) -> list[int]:
    """Column indices of A for the intercept and the chosen terms."""
    return [0] + [1 + i for i in subset]


def _finish(f: Factors, cols: list[int], z: np.ndarray) -> LinearFit:
    w = z[1:]
    shift = f.shift[[c - 1 for c in cols[1:]]]
    b0 = f.yshift + z[0] - float(np.dot(w, shift))
    return LinearFit(intercept=b0, weights=w, columns=cols, z=z)


def fit_ridge(f: Factors, train_keys, subset, alpha: float) -> LinearFit:
    """argmin ||y - b0 - T_S w||^2 + alpha ||w||^2 over the training keys' rows.

    Columns are scaled to unit norm for the solve and the penalty rows are
    scaled to match, so the problem solved is exactly the unscaled one.
    With ``alpha = 0`` this is least squares with the minimum-norm solution.
    """
    r = f.combined(train_keys)
    cols = _columns(f, subset)
    m = r[:, cols]
    b = r[:, f.p + 1]
    if alpha <= 0:
        z = np.linalg.lstsq(m, b, rcond=None)[0]
        return _finish(f, cols, z)
    d = np.linalg.norm(m, axis=0)
    d[d == 0] = 1.0
    pen = np.zeros((len(cols) - 1, len(cols)))
    pen[:, 1:] = np.diag(np.sqrt(alpha) / d[1:])
    top = m / d
    u = np.linalg.lstsq(np.vstack([top, pen]), np.concatenate([b, np.zeros(len(cols) - 1)]), rcond=None)[0]
    return _finish(f, cols, u / d)


def fit_lasso(f: Factors, train_keys, subset, alpha: float, tol: float = 1e-12,
              max_sweeps: int = 100_000) -> LinearFit:
    """argmin (1/2n) ||y - b0 - T_S w||^2 + alpha ||w||_1 by coordinate descent on the
    centred Gram matrix of the training rows (taken from their R factor)."""
    r = f.combined(train_keys)
    cols = _columns(f, subset) + [f.p + 1]
    g = r[:, cols].T @ r[:, cols]
    n = g[0, 0]
    s = g[0, 1:] / n
    c = g[1:, 1:] - n * np.outer(s, s)
    k = len(cols) - 2
    cxx, cxy = c[:k, :k] / n, c[:k, k] / n
    w = np.zeros(k)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if cxx[j, j] <= 0:
                continue
            rho = cxy[j] - cxx[j] @ w + cxx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / cxx[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.max(np.abs(w))):
            break
    z0 = s[k] - float(np.dot(s[:k], w))
    return _finish(f, _columns(f, subset), np.concatenate([[z0], w]))


def sse(f: Factors, keys, fit: LinearFit) -> float:
    """Sum of squared errors of a fit on the rows of ``keys``."""
    r = f.combined(keys)
    if r.shape[0] == 0:
        return 0.0
    v = r[:, fit.columns] @ fit.z - r[:, f.p + 1]
    return float(v @ v)


def prediction_column(features: str, terms: list[tuple[int, ...]], fit: LinearFit, subset) -> F.Column:
    """intercept + sum of weight x monomial, as one generated expression."""
    out = F.lit(float(fit.intercept))
    for w, i in zip(fit.weights, subset):
        out = out + F.lit(float(w)) * monomial_column(F.col(features), terms[i])
    return out


def degree_subset(terms: list[tuple[int, ...]], degree: int) -> list[int]:
    """Indices of the terms of degree at most ``degree``."""
    return [i for i, m in enumerate(terms) if len(m) <= degree]
