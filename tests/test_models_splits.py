"""Splits, positions, versions and models, checked against brute force on invented rows."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine.operators import regression as rg
from tablemine.operators.features import f_scores, monomials, polynomial_terms
from tablemine.operators.nonlinear import fit_mlp, fit_svr
from tablemine.operators.series import latest_version, with_positions
from tablemine.operators.split import assign_folds, train_test_split


def test_split_is_by_key_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"area{i % 300}", float(i)) for i in range(1000)], "area string, v double")
    a = {(r.area, r.v): r.is_test for r in train_test_split(df.repartition(7), "area").collect()}
    b = {(r.area, r.v): r.is_test for r in train_test_split(df.coalesce(1), "area").collect()}
    assert a == b
    for (area, _), t in a.items():
        u = int(hashlib.md5(f"42:{area}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert t == (u < 0.2)
    folds = assign_folds(df, "area", 5).groupBy("area").agg(F.countDistinct("fold").alias("k")).collect()
    assert all(r.k == 1 for r in folds)


def test_positions_follow_the_order(spark):
    rows = [(f"k{i % 37}", i % 5, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, g int, v double").repartition(6)
    got = sorted((r.pos, r.k, r.g, r.v) for r in with_positions(df, ["k", "g", "v"], partitions=4).collect())
    want = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    assert [g[0] for g in got] == list(range(500))
    assert [g[1:] for g in got] == [tuple(w) for w in want]


def test_latest_version_tie_rules(spark):
    t1, t2 = "2022-01-01 00:00:00", "2023-01-01 00:00:00"
    rows = [("a", t1, 1.0, 1.0), ("a", t2, None, 2.0), ("a", t2, 3.0, 2.0), ("a", t2, 3.0, 2.0),
            ("b", t1, None, 5.0), ("b", t1, 7.0, None)]
    df = spark.createDataFrame(rows, "k string, ts string, y1 double, y2 double").withColumn(
        "ts", F.to_timestamp("ts"))
    order = [F.col("ts"), F.col("y1").isNotNull().cast("int") + F.col("y2").isNotNull().cast("int"), F.col("y2")]
    got = {r.k: r for r in latest_version(df, "k", order).collect()}
    assert got["a"].y1 == 3.0 and got["a"].n_versions == 3
    assert got["b"].y2 == 5.0 and got["b"].n_versions == 2


def test_polynomial_term_order(spark):
    assert monomials(3, 2, include_constant=True) == [(), (0,), (1,), (2,), (0, 0), (0, 1), (0, 2), (1, 1),
                                                      (1, 2), (2, 2)]
    df = spark.createDataFrame([([2.0, 3.0, 5.0],)], "v array<double>")
    got = df.select(polynomial_terms(F.col("v"), 3, 2, include_constant=True)).first()[0]
    assert got == [1.0, 2.0, 3.0, 5.0, 4.0, 6.0, 10.0, 9.0, 15.0, 25.0]


def _design(n=200, p=4, seed=3, scale=100.0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, scale, size=(n, p))
    y = 3 + x @ rng.normal(0, 0.1, p) + 0.001 * x[:, 0] ** 2 + rng.normal(0, 1, n)
    return x, y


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


@pytest.mark.parametrize("degree,alpha", [(1, 0.0), (1, 1.0), (2, 0.0144), (3, 10.0)])
def test_ridge_from_factors_matches_direct_solve(spark, degree, alpha):
    x, y = _design()
    fold = np.arange(len(y)) % 3
    df = spark.createDataFrame([(x[i].tolist(), float(y[i]), int(fold[i])) for i in range(len(y))],
                               "f array<double>, y double, k int").repartition(5)
    f = rg.compute_factors(df, "f", 4, 3, "y", F.col("k"))
    subset = rg.degree_subset(f.terms, degree)
    fit = rg.fit_ridge(f, [0, 1], subset, alpha)
    train = fold != 2
    b0, w = _ridge(_poly(x[train], degree), y[train], alpha)
    assert np.allclose(fit.weights, w, rtol=1e-6, atol=1e-9) and abs(fit.intercept - b0) < 1e-6 * max(1, abs(b0))
    pred = b0 + _poly(x[~train], degree) @ w
    assert np.isclose(rg.sse(f, [2], fit), float(np.sum((y[~train] - pred) ** 2)), rtol=1e-6)


def test_lasso_satisfies_optimality_conditions(spark):
    x, y = _design(p=3)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i]), 0) for i in range(len(y))], "f array<double>, y double, k int")
    f = rg.compute_factors(df, "f", 3, 1, "y", F.col("k"))
    alpha = 0.5
    fit = rg.fit_lasso(f, [0], rg.degree_subset(f.terms, 1), alpha)
    resid = y - fit.intercept - x @ fit.weights
    grad = -(x - x.mean(0)).T @ resid / len(y)
    for g, w in zip(grad, fit.weights):
        if w != 0:
            assert abs(g + alpha * np.sign(w)) < 1e-6
        else:
            assert abs(g) <= alpha + 1e-6
    assert abs(resid.mean()) < 1e-8


def test_f_scores_constant_and_perfect(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 1.0, float(i % 3)) for i in range(10)],
                               "y double, perfect double, const double, some double")
    s = {r.feature: r for r in f_scores(df, ["perfect", "const", "some"], "y").collect()}
    assert s["const"].f_score == 0.0 and s["perfect"].f_score is None
    r = np.corrcoef(np.arange(10), np.arange(10) % 3)[0, 1]
    assert np.isclose(s["some"].f_score, 8 * r * r / (1 - r * r))
    assert s["perfect"].rank == 1 and s["const"].rank == 3


def test_nonlinear_models_beat_the_mean(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, size=(400, 2))
    y = np.sin(2 * x[:, 0]) * 3 + x[:, 1] ** 2 + rng.normal(0, 0.1, 400)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(400)], "f array<double>, y double")
    base = float(np.mean((y - y.mean()) ** 2))
    for model in (fit_svr(df, "f", "y", 2, c=10.0, max_iter=100), fit_mlp(df, "f", "y", 2, hidden=20, max_iter=150)):
        pred = np.array([r.prediction for r in model.predict(df, "f").orderBy(F.monotonically_increasing_id()).collect()])
        got = model.predict(df, "f").select("y", "prediction").collect()
        mse = float(np.mean([(r.y - r.prediction) ** 2 for r in got]))
        assert mse < 0.5 * base, (type(model).__name__, mse, base)
        assert len(pred) == 400


def plain_tree(x, y):
    """Predictions for its own rows by a least-squares tree that is split one node at a time."""
    best = None
    for j in range(x.shape[1]):
        for cut in np.unique(x[:, j])[:-1]:
            left = x[:, j] <= cut
            error = sum(((y[part] - y[part].mean()) ** 2).sum() for part in (left, ~left))
            if best is None or error < best[0] - 1e-9:
                best = error, left
    if best is None or y.min() == y.max():
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for part in (best[1], ~best[1]):
        out[part] = plain_tree(x[part], y[part])
    return out


def exact_svr(kernel, y, c, epsilon, sweeps=60):
    """Dual variables (they sum to zero) of kernel support-vector regression: exact steps along the best pair of rows."""
    beta, gradient, n = np.zeros(len(y)), -y.astype(float), len(y)
    for _ in range(sweeps * n):
        # Steps t raise one variable and lower another; the change of the objective is piecewise quadratic in t.
        i = int(np.argmin(gradient + epsilon * np.where(beta >= 0, 1, -1) + np.where(beta >= c, 1e9, 0)))
        bend = np.maximum(kernel[i, i] + np.diag(kernel) - 2 * kernel[i], 1e-12)
        low, high = np.maximum(-c - beta[i], beta - c), np.minimum(c - beta[i], beta + c)
        tries = [np.full(n, -beta[i]), beta, *(-(gradient[i] - gradient + epsilon * s) / bend for s in (-2, 0, 2))]
        steps = np.clip(np.array(tries), low, high)
        change = bend * steps**2 / 2 + (gradient[i] - gradient) * steps + epsilon * (
            np.abs(beta[i] + steps) - abs(beta[i]) + np.abs(beta - steps) - np.abs(beta))
        change[:, i] = 0
        best, j = np.unravel_index(np.argmin(change), change.shape)
        if change[best, j] > -1e-13:
            break
        beta[i] += steps[best, j]
        beta[j] -= steps[best, j]
        gradient += steps[best, j] * (kernel[i] - kernel[j])
    return beta


def test_svr_agrees_with_the_exact_solution(spark):
    from tablemine.operators.nonlinear import radial_kernel
    draw = np.random.default_rng(8)
    x = draw.uniform(-2, 2, size=(300, 2))
    y = np.sin(2 * x[:, 0]) * 3 + x[:, 1] ** 2 + draw.normal(0, 0.3, 300)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "f array<double>, y double")
    model = fit_svr(df, "f", "y", 2)
    kernel = radial_kernel(x, x, model.gamma)
    beta = exact_svr(kernel, y, 1.0, 0.1)
    best = y @ beta - 0.1 * np.abs(beta).sum() - beta @ kernel @ beta / 2
    assert abs(beta.sum()) < 1e-9 and 0 <= model.gap < 0.01 * model.objective
    assert model.objective - model.gap - 1e-3 <= best <= model.objective + 1e-3
    free = (np.abs(beta) > 1e-6) & (np.abs(beta) < 1 - 1e-6)
    shift = np.median((y - kernel @ beta - 0.1 * np.sign(beta))[free])
    got = np.array([r.prediction for r in model.predict(df.coalesce(1), "f").collect()])
    assert np.abs(got - kernel @ beta - shift).max() < 0.05 * y.std()


def test_network_matches_one_trained_in_numpy(spark):
    from tablemine.operators.nonlinear import network_loss
    from tablemine.operators.optimize import lbfgs
    draw = np.random.default_rng(5)
    x = draw.uniform(-2, 2, size=(500, 2))
    y = np.sin(2 * x[:, 0]) * 3 + x[:, 1] ** 2
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "f array<double>, y double").repartition(3)
    error = lambda model: model.predict(df, "f").selectExpr("avg(pow(y - prediction, 2))").first()[0]
    z = (x - x.mean(0)) / x.std(0)
    plain = lbfgs(lambda t: tuple(v / 500 for v in network_loss(z, y, t, 20)), draw.uniform(-0.5, 0.5, 81), 150, tol=1e-5)
    whole = fit_mlp(df, "f", "y", 2, hidden=20, max_iter=150)
    assert error(whole) < max(2 * 2 * plain[1], 0.02 * y.var())
    # Mini-batches, in two runs of which the second goes on from the first.
    half = fit_mlp(df, "f", "y", 2, hidden=20, max_iter=30, batch_share=0.3, rate=0.05)
    more = fit_mlp(df, "f", "y", 2, max_iter=15, batch_share=0.3, rate=0.01, start=half)
    assert error(more) < error(half) < 0.4 * y.var()


def test_exact_split_and_contiguous_folds(spark):
    df = spark.createDataFrame([(f"a{i}", float(i)) for i in range(103)], "area string, v double")
    exact = train_test_split(df, "area", exact=True).collect()
    assert sum(r.is_test for r in exact) == 21
    folds = assign_folds(df, "area", 5, shuffle=False, order_by=["v"]).orderBy("v").collect()
    seq = [r.fold for r in folds]
    assert seq == sorted(seq) and set(seq) == {0, 1, 2, 3, 4}
    sizes = [seq.count(k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1


def test_assemble_and_one_hot(spark):
    from tablemine.operators.features import assemble_features, one_hot
    df = spark.createDataFrame([("u", 1, 2.0, 3.0, "lo"), ("v", 2, None, 5.0, None)],
                               "id string, n int, x double, y double, g string")
    a = assemble_features(df, "y", exclude=("n",), keep=("id",)).collect()
    assert a[0].features == [2.0] and a[1].features == [None] and a[0].y == 3.0
    enc, names = one_hot(df, ["g"])
    assert names == ["g_lo"] and "g" not in enc.columns
    assert [r.g_lo for r in enc.collect()] == [1.0, 0.0]


def test_quantiles_long_form(spark):
    from tablemine.operators.quantile import quantiles
    df = spark.createDataFrame([(float(i), float(-i)) for i in range(1, 11)], "a double, b double")
    got = {(r.column_name, r.p): r.value for r in quantiles(df, ["a", "b"], [0.1, 0.5]).collect()}
    assert got == {("a", 0.1): 1.0, ("a", 0.5): 5.0, ("b", 0.1): -10.0, ("b", 0.5): -6.0}
    approx = quantiles(df, ["a"], [0.5], rel_error=0.25).collect()
    assert 3.0 <= approx[0].value <= 8.0
