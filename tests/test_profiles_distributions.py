"""Profiles, correlations and distribution tables on small invented rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tablemine.operators import distribution as dist
from tablemine.operators import profile as pr
from tablemine.operators.correlation import corr_pairs


def test_null_nan_and_token_counts(spark):
    df = spark.createDataFrame([(None, ".."), (float("nan"), "x"), (1.0, None)], "d double, t string")
    nulls = {r.column_name: r.n_null for r in pr.null_counts(df).collect()}
    miss = {r.column_name: (r.n_missing, r.n_missing_tokens) for r in pr.missing_counts(df).collect()}
    assert nulls == {"d": 1, "t": 1}
    assert miss == {"d": (2, 2), "t": (1, 2)}
    assert pr.missing_total(df, "t").first().n_missing == 3


def test_duplicates_count_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a int, b string")
    r = pr.duplicate_count(df, "t").first()
    assert (r.n_rows, r.n_distinct, r.n_duplicates) == (4, 2, 2)
    assert pr.distinct_rows(df).count() == 2


def test_describe_text_and_numbers(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", float("nan")), (None, 3.0)], "s string, x double")
    d = {r.column_name: r for r in pr.describe(df).collect()}
    assert d["s"].min_text == "a" and d["s"].max_text == "b" and d["s"].mean is None
    assert d["x"].n == 3 and d["x"].mean == 2.0 and d["x"].max == 3.0


def test_two_correlations(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (4.0, None, 5.0)],
                               "x double, y double, c double")
    pair = {(r.col_a, r.col_b): r.r for r in corr_pairs(df, ["x", "y", "c"]).collect()}
    zero = {(r.col_a, r.col_b): r.r for r in corr_pairs(df, ["x", "y", "c"], zero_fill=True).collect()}
    assert math.isclose(pair[("x", "y")], 1.0)
    assert math.isclose(zero[("x", "y")], -0.2, rel_tol=1e-9)
    assert pair[("x", "c")] is None and pair[("c", "c")] is None
    assert pair[("x", "y")] == pair[("y", "x")]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (10.0,), (None,)], "x double")
    h = dist.histogram(df, "x", 10).orderBy("bin").collect()
    assert len(h) == 10 and sum(r["count"] for r in h) == 4 and h[-1]["count"] == 2
    const = dist.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 10).collect()
    assert sum(r["count"] for r in const) == 2
    assert min(r.lower for r in const) == 2.5 and max(r.upper for r in const) == 3.5


def test_density_integrates_to_one_and_constant_is_null(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(0, 1, 300)], "x double")
    d = dist.density(df, "x", 1000, 3.0).orderBy("point").collect()
    xs = np.array([r.x for r in d])
    ys = np.array([r.density for r in d])
    assert abs(float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs))) - 1.0) < 1e-3
    const = dist.density(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 10).collect()
    assert len(const) == 10 and all(r.density is None for r in const)


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    b = dist.box_stats(df, "x").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert (b.q1, b.q3, b.median) == (q1, q3, 3.0)
    assert b.whisker_high == 4.0 and b.whisker_low == 1.0 and b.n_outliers == 1


def test_grouped_density_marks_flat_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", 3.0), ("c", 5.0), ("c", 5.0)],
                               "g string, x double")
    out = dist.grouped_density(df, "x", ["g"], 50, 3.0).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append(r)
    assert len(by["a"]) == 50 and len(by["b"]) == 1 and len(by["c"]) == 1
    assert by["b"][0].density is None and by["b"][0].point == 0
    xs = sorted((r.x_at, r.density) for r in by["a"])
    area = sum((xs[i + 1][0] - xs[i][0]) * (xs[i + 1][1] + xs[i][1]) / 2 for i in range(len(xs) - 1))
    assert abs(area - 1.0) < 0.01


def test_pair_grid_diagonal_counts_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0), (3.0, 4.0)], "a double, b double")
    g = dist.pair_grid(df, ["a", "b"], 5)
    diag = g.where((F.col("col_a") == "a") & (F.col("col_b") == "a")).agg(F.sum("count")).first()[0]
    off = g.where((F.col("col_a") == "a") & (F.col("col_b") == "b")).agg(F.sum("count")).first()[0]
    assert diag == 3 and off == 2


def test_violin_facet_and_binned_error_boxes(spark):
    from tablemine.operators.evaluate import errors_by_feature_value
    rng = np.random.default_rng(2)
    rows = [(float(g), float(v), float(e)) for g, v, e in zip(rng.integers(0, 3, 200), rng.normal(5, 2, 200),
                                                            rng.normal(0, 1, 200))]
    df = spark.createDataFrame(rows, "g double, v double, residual double")
    vi = dist.violin_stats(df, "v", "g", 30).collect()
    assert len(vi) == 90 and all(r.q1 <= r.median <= r.q3 for r in vi)
    assert len(dist.facet_density(df, "v", "g", 40).collect()) == 120
    boxes = errors_by_feature_value(df, ["v"], bins=4).collect()
    assert len(boxes) == 4 and sum(r.n for r in boxes) == 200


def test_profile_finds_texts_without_sorting_cells(spark):
    nan = float("nan")
    rows = [("b", None, 1, nan), ("b", None, 1, nan), ("", None, None, 2.0), (None, None, 3, None), (None, None, 3, None), ("É", None, 3, 4.0)]
    profile = pr.profile_table(spark.createDataFrame(rows, "s string, `no.text` string, k int, x double"), "odd")
    got = {r.column_name: (r.n_rows, r.dup_rows, r.non_null, r.missing, r.mean, r.min, r.max, r.min_text, r.max_text) for r in profile.collect()}
    assert got == {"s": (6, 2, 4, 2, None, None, None, "", "É"), "no.text": (6, 2, 0, 6, None, None, None, None, None),
                   "k": (6, 2, 5, 1, 2.2, 1.0, 3.0, None, None), "x": (6, 2, 4, 4, 3.0, 2.0, 4.0, None, None)}
    # Every row has a cell for each column, with the column's number i.
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[i#" in plan and "Sort [i#" not in plan


def test_wide_table_profile_matches_pandas(spark):
    rng = np.random.default_rng(9)
    n, k = 300, 30
    data = rng.normal(size=(n, k))
    data[rng.random((n, k)) < 0.1] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in data]
    df = spark.createDataFrame(rows, ", ".join(f"c{j} double" for j in range(k)))
    prof = {r.column_name: r for r in pr.profile_table(df, "wide").collect()}
    desc = {r.column_name: r for r in pr.describe(df).collect()}
    for j in range(k):
        col = data[:, j][~np.isnan(data[:, j])]
        p, d = prof[f"c{j}"], desc[f"c{j}"]
        assert p.n_rows == n and p.n_columns == k and p.dup_rows == 0 and p.non_null == len(col) == d.n
        assert math.isclose(p.mean, col.mean(), rel_tol=1e-9) and math.isclose(d.stddev, col.std(ddof=1), rel_tol=1e-9)
        assert p.min == col.min() and d.max == col.max()
