"""Results and plans that must not depend on the size, order or partitions of the input."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from tablemine.operators.distribution import histogram, pair_grid
from tablemine.operators.regression import compute_factors, fit_ridge
from tablemine.operators.series import with_positions
from tablemine.session import spread


def test_counted_values_lie_within_their_bin(spark):
    values = [round(0.1 * k, 1) for k in range(-40, 71)] + [0.3, 2.7]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 50).orderBy("bin").collect()
    for r in bins:
        inside = [v for v in values if r["lower"] <= v and (v < r["upper"] or r["bin"] == 50)]
        assert r["count"] == len(inside)


def test_pair_grid_of_an_empty_table(spark):
    assert pair_grid(spark.createDataFrame([], "a double, b double"), ["a", "b"]).count() == 0


def test_fit_ignores_order_and_partitions(spark):
    source = np.random.default_rng(5)
    x = np.sort(1000 + source.normal(size=(3000, 2)), axis=0)
    rows = [(r.tolist(), float(r @ [2.0, -1.0] + 3 + e)) for r, e in zip(x, source.normal(size=3000))]
    df = spark.createDataFrame(rows, "x array<double>, y double")
    want = np.linalg.lstsq(np.column_stack([np.ones(3000), x]), np.array([y for _, y in rows]), rcond=None)[0]
    for frame, fan_in in ((df.coalesce(1), 64), (df.repartition(40), 3), (df.repartitionByRange(9, "y"), 2)):
        fit = fit_ridge(compute_factors(frame, "x", 2, 1, "y", F.lit(0), fan_in), [0], [0, 1], 0.0)
        assert np.allclose([fit.intercept, *fit.weights], want, rtol=1e-8)


def test_positions_with_many_partitions(spark):
    got = with_positions(spark.range(5000).select((4999 - F.col("id")).alias("v")), ["v"], partitions=600).collect()
    assert sorted((r["pos"], r["v"]) for r in got) == [(i, i) for i in range(5000)]


def test_spreading_runs_no_shuffle(spark):
    counted = spark.sparkContext.accumulator(0)
    rows = spark.range(20).rdd.map(lambda r: (counted.add(1), r[0])[1:]).toDF("id long").groupBy("id").count()
    spread(rows)
    assert counted.value == 0


def test_job_folder_is_found_by_the_next_application(tmp_path):
    code = ("from pyspark.sql import SparkSession; from tablemine import session; "
            f"s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.checkpoint.dir', '{tmp_path}').getOrCreate(); "
            "print('FOLDER', session.job_path(s, 'job', '/data'))")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = lambda: subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True).stdout.split("FOLDER ")[1]
    assert run() == run()


def test_every_name_has_a_row_on_an_empty_table(spark):
    from tablemine.operators.correlation import corr_pairs, corr_square
    from tablemine.operators.features import f_scores
    from tablemine.operators.profile import describe, profile_table
    from tablemine.operators.quantile import approx_quantiles, quantiles
    none = spark.createDataFrame([], "a double, b double, t string")
    assert [tuple(r) for r in describe(none).orderBy("column_name").collect()] == [(c, 0, *[None] * 6) for c in "abt"]
    assert {(r["column_name"], r["n_rows"], r["dup_rows"], r["missing"]) for r in profile_table(none, "none").collect()} == {(c, 0, 0, 0) for c in "abt"}
    assert sorted(tuple(r) for r in corr_pairs(none, ["a", "b"]).collect()) == [(x, y, 0, None) for x in "ab" for y in "ab"]
    assert corr_square(none, ["a", "b"]).count() == 2
    assert sorted((r["feature"], r["n"], r["f_score"]) for r in f_scores(none, ["a"], "b").collect()) == [("a", 0, None)]
    assert sorted(map(tuple, quantiles(none, ["a", "b"], [0.5]).collect())) == [("a", 0.5, None), ("b", 0.5, None)]
    assert sorted((r["column_name"], r["n"]) for r in approx_quantiles(none, ["a", "b"]).collect()) == [("a", 0), ("b", 0)]


def test_correlations_of_far_gappy_and_constant_columns(spark):
    from tablemine.operators.correlation import corr_pairs
    source = np.random.default_rng(3)
    x = source.normal(size=(4000, 4)) + [1e7, 0, -5, 0]
    x[:, 1] += x[:, 0] - 1e7
    x[:, 3] = 0.1
    gaps = source.random(x.shape) < 0.2
    rows = [tuple(None if g else float(v) for v, g in zip(r, gap)) for r, gap in zip(x, gaps)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(13)
    for r in corr_pairs(df, list("abcd")).collect():
        i, j = "abcd".index(r["col_a"]), "abcd".index(r["col_b"])
        both = ~gaps[:, i] & ~gaps[:, j]
        assert r["n"] == both.sum()
        if 3 in (i, j):
            assert r["r"] is None
        else:
            assert abs(r["r"] - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 1e-9
