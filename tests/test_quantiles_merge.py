"""Order statistics and the outer merge, including the paths taken for hot groups and keys."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablemine.operators.merge import outer_merge
from tablemine.operators.quantile import interpolated_quantiles, lower_quantiles


def _lower(vals, p):
    s = sorted(vals)
    return s[max(1, math.ceil(p * len(s))) - 1]


def _rows(seed=7, groups=4, n=400):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        g = rng.choice(["a", "b", "c", "d"][:groups])
        v = rng.choice([None, float("nan"), round(rng.gauss(10, 3), 1), 5.0, 5.0])
        out.append((g, v))
    # A hot group: a third of the rows in one key.
    out += [("hot", float(i % 97)) for i in range(n // 2)]
    return out


def test_quantiles_match_numpy_on_both_paths(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    by = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            by.setdefault(g, []).append(v)
    # Whole groups, and groups split into ranges.
    for range_rows in (1_000_000, 3):
        low = {r.g: r for r in lower_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["a", "b", "c"],
                                               range_rows=range_rows).collect()}
        mid = {r.g: r for r in interpolated_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["a", "b", "c"],
                                                      range_rows=range_rows).collect()}
        for g, vals in by.items():
            assert low[g].n == len(vals)
            assert [low[g].a, low[g].b, low[g].c] == [_lower(vals, p) for p in (0.25, 0.5, 0.75)]
            want = np.quantile(np.array(vals), [0.25, 0.5, 0.75])
            assert np.allclose([mid[g].a, mid[g].b, mid[g].c], want)


def test_global_quantiles_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert lower_quantiles(df, "x", [0.5]).first()["q_0.5"] == 2.0
    assert interpolated_quantiles(df, "x", [0.5]).first()["q_0.5"] == 2.5


def _merge_rows(spark):
    # Made-up area names, with a spelling variant, keys on one side only and repeats.
    g = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), ("b ", 3), ("H", 4), ("H", 5), (None, 6)],
                              "area string, gv int")
    i = spark.createDataFrame([("A", 10.0), ("C", 20.0), ("H", 30.0), ("H", 31.0), ("H", 30.0), (None, 1.0)],
                              "area string, iv double")
    p = spark.createDataFrame([("A", "x"), ("D", "y"), ("H", "z"), ("H", "z")], "area string, pv string")
    return g, i, p


def _expected(g, i, p):
    keys = set(r.area for df in (g, i, p) for r in df.collect()) - {None}
    count = sum(1 for df in (g, i, p) for r in df.collect() if r.area is None)
    for k in keys:
        cg = sum(1 for r in g.collect() if r.area == k)
        ci = sum(1 for r in i.collect() if r.area == k)
        cp = sum(1 for r in p.collect() if r.area == k)
        count += max(1, cg) * max(1, ci) * max(1, cp)
    return count


def test_outer_merge_counts_and_hot_key_path_agree(spark):
    g, i, p = _merge_rows(spark)
    plain = outer_merge([g, i, p], "area")
    salted = outer_merge([g, i, p], "area", hot_rows=1)
    assert plain.columns == ["area", "gv", "iv", "pv"] == salted.columns
    assert plain.count() == _expected(g, i, p) == salted.count()
    key = ["area", "gv", "iv", "pv"]
    def order(t):
        return tuple((x is None, str(x)) for x in t)
    a = sorted((tuple(r) for r in plain.select(*key).collect()), key=order)
    b = sorted((tuple(r) for r in salted.select(*key).collect()), key=order)
    assert a == b
    assert plain.where(F.col("area") == "b ").count() == 1


def test_both_quantile_paths_agree_on_stored_tables(spark, sf_dir, duck):
    from tablemine.operators.quantile import column_lower_medians
    from tablemine.sources import tables as tb
    inc = spark.read.parquet(tb.table_path(sf_dir, tb.INCOME))
    cols = list(tb.INCOME_YEARS[:4])
    wide = column_lower_medians(inc, cols)
    split = column_lower_medians(inc, cols, range_rows=50)
    want = duck.execute("SELECT " + ", ".join(f"quantile_disc({c}, 0.5)" for c in cols) +
                        " FROM income_inequality").fetchall()[0]
    assert [wide[c] for c in cols] == [split[c] for c in cols] == list(want)
    by_country = {r.iso3: (r.n, r.m) for r in interpolated_quantiles(
        inc, "income_ineq_2021", [0.5], ["iso3"], ["m"], range_rows=20).collect()}
    rows = duck.execute("SELECT iso3, count(income_ineq_2021), quantile_cont(income_ineq_2021, 0.5) FROM "
                        "income_inequality WHERE income_ineq_2021 IS NOT NULL GROUP BY iso3").fetchall()
    assert len(rows) == len(by_country)
    for iso3, n, m in rows:
        assert by_country[iso3][0] == n and math.isclose(by_country[iso3][1], m, rel_tol=1e-12)


def test_infinite_values_keep_their_ranks(spark):
    vals = [float("-inf"), 1.0, 2.0, 3.0, 4.0, 5.0, float("inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for rr in (1_000_000, 2):
        got = lower_quantiles(df, "x", [0.125, 0.5, 1.0], names=["a", "b", "c"], range_rows=rr).first()
        assert (got.n, got.a, got.b, got.c) == (8, float("-inf"), 3.0, float("inf"))


def test_merge_of_keys_hot_on_either_side(spark):
    # Made-up keys: many different rows left, many right, and many exact copies on both sides.
    left = spark.createDataFrame([("L", i) for i in range(300)] + [("R", 1)] + [("C", 7)] * 90 + [("x", 0)], "k string, a int")
    right = spark.createDataFrame([("R", i) for i in range(200)] + [("L", 1)] * 2 + [("C", 8)] * 70 + [("y", 0)], "k string, b int")
    got = {r.k: (r.n, r.d) for r in outer_merge([left, right], "k", hot_rows=50).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("a", "b")).alias("d")).collect()}
    assert got == {"L": (600, 300), "R": (200, 200), "C": (6300, 1), "x": (1, 1), "y": (1, 1)}


def test_sketched_brackets_keep_quantiles_exact(spark, monkeypatch):
    from tablemine.operators import quantile
    # A coarse sketch, so that groups of a few thousand rows are bracketed in part and narrowed again.
    monkeypatch.setattr(quantile, "ACCURACY", 200)
    rng = random.Random(3)
    rows = [("smooth", rng.gauss(0, 1)) for _ in range(6000)] + [("steps", float(rng.choice([1, 1, 1, 2, 9]))) for _ in range(5000)]
    rows += [("skewed", math.exp(rng.gauss(0, 9))) for _ in range(4000)] + [("small", float(i)) for i in range(7)]
    df, probs = spark.createDataFrame(rows, "g string, v double").repartition(6), [0.9, 0.01, 0.5, 1.0, 0.0]
    for range_rows in (1_000_000, 100):
        low = lower_quantiles(df, "v", probs, ["g"], list("abcde"), range_rows).collect()
        mid = {r.g: r for r in interpolated_quantiles(df, "v", probs, ["g"], list("abcde"), range_rows).collect()}
        for r in low:
            own = [v for g, v in rows if g == r.g]
            assert [r.n, *r[2:]] == [len(own), *(_lower(own, p) for p in probs)]
            assert np.allclose(mid[r.g][2:], np.quantile(own, probs), rtol=1e-12)
    assert lower_quantiles(df.where("v > 1e300"), "v", [0.5], ["g"]).count() == 0


def test_merge_shuffles_each_table_once(spark):
    g, i, p = _merge_rows(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = outer_merge([g, i, p], "area")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The three tables and their united keys.
    assert plan.count("Exchange hashpartitioning") == 4


def test_rows_of_a_heavy_key_are_spread_over_tasks(spark):
    left = spark.createDataFrame([("H", i) for i in range(3000)] + [("x", 0)], "k string, a int")
    right = spark.createDataFrame([("H", 1), ("H", 2), ("y", 3)], "k string, b int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = outer_merge([left, right], "k", hot_rows=100)
        tasks = merged.where("k = 'H'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in tasks) == 6000 and max(r["count"] for r in tasks) < 3000
