"""Cross-validation, grid search, hold-out sweeps and model comparison for the
linear family, each costing one distributed pass.

Rows carry a feature array, a label and an integer key: a fold number for
training rows and ``TEST_KEY`` for held-out rows.  One pass computes the R
factor of every key (``regression.compute_factors``) for the highest degree
needed; every candidate fit and every fold or test score is then a small
solve on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.operators import regression as rg

TEST_KEY = -1


def factors_by_key(df: DataFrame, features: str, n_features: int, degree: int, label: str,
                   key: Column) -> rg.Factors:
    return rg.compute_factors(df, features, n_features, degree, label, key)


def fold_mse(f: rg.Factors, folds: int, degree: int, alpha: float, lasso: bool = False) -> list[float]:
    """Held-out mean squared error of each non-empty fold, fitting on the other folds."""
    subset = rg.degree_subset(f.terms, degree)
    out = []
    for k in range(folds):
        nk = f.count([k])
        if not nk:
            continue
        train = [j for j in range(folds) if j != k]
        fit = rg.fit_lasso(f, train, subset, alpha) if lasso else rg.fit_ridge(f, train, subset, alpha)
        out.append(rg.sse(f, [k], fit) / nk)
    return out


def test_rmse(f: rg.Factors, train_keys, degree: int, alpha: float, lasso: bool = False) -> float | None:
    """RMSE on the test key after fitting on ``train_keys``."""
    subset = rg.degree_subset(f.terms, degree)
    fit = rg.fit_lasso(f, train_keys, subset, alpha) if lasso else rg.fit_ridge(f, train_keys, subset, alpha)
    n = f.count([TEST_KEY])
    return math.sqrt(rg.sse(f, [TEST_KEY], fit) / n) if n else None


def cross_validate(spark: SparkSession, f: rg.Factors, folds: int, degree: int, alpha: float) -> DataFrame:
    """``(fold, n, rmse, mean_rmse, std_rmse)``: RMSE per fold, their mean and population deviation."""
    subset = rg.degree_subset(f.terms, degree)
    rows = []
    for k in range(folds):
        n = f.count([k])
        fit = rg.fit_ridge(f, [j for j in range(folds) if j != k], subset, alpha)
        rows.append((k, n, math.sqrt(rg.sse(f, [k], fit) / n) if n else None))
    scores = [r[2] for r in rows if r[2] is not None]
    mean = float(np.mean(scores)) if scores else None
    std = float(np.std(scores)) if scores else None
    return spark.createDataFrame([(k, n, r, mean, std) for k, n, r in rows],
                                 "fold int, n bigint, rmse double, mean_rmse double, std_rmse double")


def grid_search(spark: SparkSession, f: rg.Factors, folds: int, degrees, alphas,
                with_test: bool = True) -> DataFrame:
    """``(degree, alpha, cv_mse, cv_rmse, rank, test_rmse)``.

    cv_mse is the mean over folds of each held-out fold's MSE; rank orders by
    cv_mse, then lower degree, then lower alpha; the winner is refitted on all
    folds and scored on the test key (``test_rmse`` NULL for the others).
    """
    grid = []
    for d in degrees:
        for a in alphas:
            mses = fold_mse(f, folds, d, a)
            grid.append((int(d), float(a), float(np.mean(mses)) if mses else None))
    order = sorted(range(len(grid)), key=lambda i: (grid[i][2] is None, grid[i][2] or 0.0, grid[i][0], grid[i][1]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    best = {}
    if with_test and order:
        d, a, _ = grid[order[0]]
        best[order[0]] = test_rmse(f, list(range(folds)), d, a)
    rows = [(d, a, m, math.sqrt(m) if m is not None else None, rank[i], best.get(i))
            for i, (d, a, m) in enumerate(grid)]
    return spark.createDataFrame(rows, "degree int, alpha double, cv_mse double, cv_rmse double, rank int, "
                                       "test_rmse double")


def holdout_sweep(spark: SparkSession, f: rg.Factors, train_keys, sweeps) -> DataFrame:
    """``(sweep, value, rmse)``: test RMSE for each ``(name, value, degree, alpha)`` in ``sweeps``."""
    rows = [(name, float(value), test_rmse(f, train_keys, d, a)) for name, value, d, a in sweeps]
    return spark.createDataFrame(rows, "sweep string, value double, rmse double")


def compare_models(spark: SparkSession, f: rg.Factors, train_keys, models) -> DataFrame:
    """``(model, n_test, rmse)`` for each ``(name, degree, alpha, is_lasso)`` in ``models``."""
    n_test = f.count([TEST_KEY])
    rows = [(name, n_test, test_rmse(f, train_keys, d, a, lasso)) for name, d, a, lasso in models]
    return spark.createDataFrame(rows, "model string, n_test bigint, rmse double")


def split_key(is_test: Column, fold: Column | None = None) -> Column:
    """The factor key: ``TEST_KEY`` for test rows, else the fold (or 0)."""
    return F.when(is_test, F.lit(TEST_KEY)).otherwise(fold if fold is not None else F.lit(0))
