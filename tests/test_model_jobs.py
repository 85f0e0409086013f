"""Model jobs over the stored tables against direct NumPy solutions on the collected model set."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tablemine.plans import modeling as M
from tablemine.plans import profiling as PR
from tablemine.plans import selection as SE
from tablemine.sources import tables as tb


def _unit(prefix, area):
    return int(hashlib.md5(f"{prefix}{area}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.fixture(scope="module")
def model_rows(spark, sf_dir):
    ms = M.model_set_query(spark, sf_dir).toPandas()
    x = np.vstack(ms.features.to_numpy())
    y = ms.label.to_numpy()
    test = np.array([_unit("42:", a) < 0.2 for a in ms.area])
    fold5 = np.array([math.floor(5 * _unit("fold42:", a)) for a in ms.area])
    fold10 = np.array([math.floor(10 * _unit("fold42:", a)) for a in ms.area])
    return ms, x, y, test, fold5, fold10


def _poly(x, degree):
    cols = [np.prod(x[:, list(m)], axis=1) for d in range(1, degree + 1)
            for m in itertools.combinations_with_replacement(range(x.shape[1]), d)]
    return np.column_stack(cols)


def _ridge(x, y, a):
    mx, my = x.mean(0), y.mean()
    xc, yc = x - mx, y - my
    if a == 0:
        w = np.linalg.lstsq(xc, yc, rcond=None)[0]
    else:
        w = np.linalg.lstsq(np.vstack([xc, np.sqrt(a) * np.eye(x.shape[1])]),
                            np.concatenate([yc, np.zeros(x.shape[1])]), rcond=None)[0]
    return my - mx @ w, w


def _rmse(y, p):
    return float(np.sqrt(np.mean((y - p) ** 2)))


def test_linear_and_ridge_coefficients(spark, sf_dir, model_rows):
    _, x, y, test, _, _ = model_rows
    for job, alpha in ((M.linear_coefficients, 0.0), (M.ridge_coefficients, 1.0)):
        got = job(spark, sf_dir).toPandas()
        b0, w = _ridge(x[~test], y[~test], alpha)
        assert list(got.term) == ["intercept", *M.MODEL_FEATURES]
        assert np.allclose(got.value.to_numpy(), np.concatenate([[b0], w]), rtol=1e-7, atol=1e-9)


def test_lasso_is_optimal(spark, sf_dir, model_rows):
    _, x, y, test, _, _ = model_rows
    got = M.lasso_coefficients(spark, sf_dir).toPandas().value.to_numpy()
    b0, w = got[0], got[1:]
    xt, yt = x[~test], y[~test]
    resid = yt - b0 - xt @ w
    grad = -(xt - xt.mean(0)).T @ resid / len(yt)
    for g, wj in zip(grad, w):
        assert abs(g + 0.01 * np.sign(wj)) < 1e-6 if wj != 0 else abs(g) <= 0.01 + 1e-6


def test_poly_ridge_and_linear_predictions(spark, sf_dir, model_rows):
    ms, x, y, test, _, _ = model_rows
    p2 = _poly(x, 2)
    b0, w = _ridge(p2[~test], y[~test], M.CHOSEN_ALPHA)
    got = M.poly_ridge_predictions(spark, sf_dir).toPandas()
    want = pd.DataFrame({"area": ms.area[test].to_numpy(), "prediction": b0 + p2[test] @ w})
    assert len(got) == int(test.sum())
    assert np.allclose(np.sort(got.prediction.to_numpy()), np.sort(want.prediction.to_numpy()), rtol=1e-7)
    b0, w = _ridge(x[~test], y[~test], 0.0)
    lin = M.linear_predictions(spark, sf_dir).toPandas()
    assert np.allclose(np.sort(lin.prediction.to_numpy()), np.sort(b0 + x[test] @ w), rtol=1e-7)


def test_model_comparison_and_sweeps(spark, sf_dir, model_rows):
    _, x, y, test, _, _ = model_rows
    got = {r.model: r for r in M.model_comparison(spark, sf_dir).collect()}
    b0, w = _ridge(x[~test], y[~test], 0.0)
    assert got["linear"].n_test == int(test.sum())
    assert math.isclose(got["linear"].rmse, _rmse(y[test], b0 + x[test] @ w), rel_tol=1e-7)
    p2 = _poly(x, 2)
    b0, w = _ridge(p2[~test], y[~test], 1.0)
    assert math.isclose(got["poly_ridge"].rmse, _rmse(y[test], b0 + p2[test] @ w), rel_tol=1e-7)
    sweep = {(r.sweep, round(r.value, 12)): r.rmse for r in M.holdout_sweeps(spark, sf_dir).collect()}
    for d in (1, 2):
        pd_ = _poly(x, d)
        b0, w = _ridge(pd_[~test], y[~test], M.CHOSEN_ALPHA)
        assert math.isclose(sweep[("degree", float(d))], _rmse(y[test], b0 + pd_[test] @ w), rel_tol=1e-6)
    a = 10 ** (-4 + 3 * 9 / 9)
    b0, w = _ridge(p2[~test], y[~test], a)
    assert math.isclose(sweep[("alpha", round(a, 12))], _rmse(y[test], b0 + p2[test] @ w), rel_tol=1e-6)


def test_cross_validation(spark, sf_dir, model_rows):
    _, x, y, _, fold5, _ = model_rows
    p2 = _poly(x, 2)
    got = {r.fold: r for r in M.cross_validation(spark, sf_dir).collect()}
    scores = []
    for k in range(5):
        b0, w = _ridge(p2[fold5 != k], y[fold5 != k], M.CHOSEN_ALPHA)
        scores.append(_rmse(y[fold5 == k], b0 + p2[fold5 == k] @ w))
        assert got[k].n == int((fold5 == k).sum()) and math.isclose(got[k].rmse, scores[-1], rel_tol=1e-7)
    assert math.isclose(got[0].mean_rmse, float(np.mean(scores)), rel_tol=1e-9)
    assert math.isclose(got[0].std_rmse, float(np.std(scores)), rel_tol=1e-6)


def test_grid_search_and_tuning(spark, sf_dir, model_rows):
    _, x, y, test, fold5, fold10 = model_rows
    tr = ~test
    grid = M.ridge_grid_search(spark, sf_dir).toPandas()
    for _, r in grid.iterrows():
        if r.degree == 3:
            continue
        pd_ = _poly(x, int(r.degree))
        mses = []
        for k in range(5):
            fit, val = tr & (fold5 != k), tr & (fold5 == k)
            b0, w = _ridge(pd_[fit], y[fit], r.alpha)
            mses.append(float(np.mean((y[val] - b0 - pd_[val] @ w) ** 2)))
        assert math.isclose(r.cv_mse, float(np.mean(mses)), rel_tol=1e-7)
    assert sorted(grid["rank"]) == list(range(1, 10))
    assert grid.test_rmse.notna().sum() == 1 and grid.loc[grid["rank"] == 1, "test_rmse"].notna().all()
    fine = M.ridge_fine_tuning(spark, sf_dir).toPandas()
    assert len(fine) == 20 and sorted(fine["rank"]) == list(range(1, 21))
    p2 = _poly(x, 2)
    r = fine.iloc[0]
    mses = []
    for k in range(10):
        fit, val = tr & (fold10 != k), tr & (fold10 == k)
        b0, w = _ridge(p2[fit], y[fit], r.alpha)
        mses.append(float(np.mean((y[val] - b0 - p2[val] @ w) ** 2)))
    assert math.isclose(r.cv_mse, float(np.mean(mses)), rel_tol=1e-7)


def test_reduce_features_matches_pandas(spark, sf_dir):
    from tablemine.plans.preparation import prepared_dataset
    from tablemine.functions.parse import parse_decimal
    from pyspark.sql import functions as F
    prepared = prepared_dataset(spark, sf_dir)
    pdf = prepared.select(*[parse_decimal(c).alias(c) if c in tb.GENDER_TEXT else F.col(c)
                            for c in prepared.columns]).toPandas()
    got = SE.reduce_features_job(spark, sf_dir).toPandas().set_index("feature")
    for cat in SE.CATEGORIES:
        for level in sorted(pdf[cat].dropna().unique()):
            pdf[f"{cat}_{level}"] = (pdf[cat] == level).astype(float)
    for feat, row in got.iterrows():
        both = pdf[[feat, tb.TARGET]].astype(float).dropna()
        assert row.n == len(both)
        if both[feat].std() > 0:
            assert math.isclose(row.r, float(np.corrcoef(both[feat], both[tb.TARGET])[0, 1]), rel_tol=1e-7)
    assert got.selected.sum() <= 10 and not got.loc[SE.DROPPED_INDICATORS, "selected"].any()


def test_approximate_medians_within_rank_tolerance(spark, sf_dir):
    got = PR.income_year_medians_approx(spark, sf_dir).collect()
    inc = spark.read.parquet(tb.table_path(sf_dir, tb.INCOME)).toPandas()
    for r in got:
        vals = np.sort(inc[r.column_name].dropna().to_numpy())
        assert r.n == len(vals)
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        assert lo <= hi and min(abs(k - 0.5 * len(vals)) for k in range(lo, hi + 1)) <= 0.25 * len(vals)
