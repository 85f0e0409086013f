"""Densities over ranges, the error reports of the chosen model and its estimates, recomputed with NumPy."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine.operators.distribution import binned_density, binned_violins, histogram_density
from tablemine.plans import exploration, modeling, study


def kernel_density(x: np.ndarray, at) -> np.ndarray:
    h = x.std(ddof=1) * len(x) ** -0.2
    return np.exp(-0.5 * ((np.asarray(at, float)[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))


@pytest.fixture(scope="module")
def errors(spark, small_dir):
    return modeling.poly_ridge_predictions(spark, small_dir).toPandas().eval("label - prediction").to_numpy()


@pytest.mark.parametrize("job,col,by,points,reach", [
    (exploration.deprivation_violins_by_range, "education_deprivation", "mpi_hdro", 100, 2),
    (exploration.poverty_ridgeline_by_range, "mpi_hdro", "education_deprivation", 200, 3)])
def test_curves_over_ranges(spark, small_dir, duck, job, col, by, points, reach):
    got = job(spark, small_dir).toPandas().sort_values(["bin", "point"])
    rows = spark.read.parquet(f"{small_dir}/poverty_index.parquet").select(col, by).dropna().toPandas()
    x_name = "y_at" if "y_at" in got else "x_at"
    assert sorted(set(got["bin"])) == list(range(1, 11))
    total = 0
    for b, curve in got.groupby("bin"):
        low, high = curve[["lower", "upper"]].iloc[0]
        own = rows[(rows[by] >= low) & ((rows[by] < high) | (b == 10))][col].to_numpy()
        assert (curve["n"] == len(own)).all()
        total += len(own)
        if len(own) < 2 or own.std() == 0:
            assert len(curve) == 1 and curve["density"].isna().all()
            continue
        h = own.std(ddof=1) * len(own) ** -0.2
        assert np.allclose(curve[x_name], np.linspace(own.min() - reach * h, own.max() + reach * h, points))
        assert np.allclose(curve["density"], kernel_density(own, curve[x_name]))
        if "median" in curve:
            assert np.allclose(curve[["q1", "median", "q3"]].iloc[0], np.quantile(own, [0.25, 0.5, 0.75]))
    assert total == len(rows)


def test_curves_over_ranges_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (None, 3.0)], "v double, g double")
    rows = binned_violins(same, "v", "g").orderBy("bin").collect()
    assert len(rows) == 10 and (rows[0]["lower"], rows[9]["upper"]) == (1.5, 2.5) and sum(r["n"] for r in rows) == 2
    assert all(r["density"] is None and (r["median"] == 1.0) == (r["n"] == 2) for r in rows)
    assert [r["n"] for r in binned_density(same.limit(0), "v", "g", 5, 2.0).collect()] == [0] * 10


def test_error_density(spark, small_dir, errors):
    got = study.error_density(spark, small_dir).orderBy("bin").toPandas()
    n, span = len(errors), np.ptp(errors)
    iqr = np.subtract(*np.quantile(errors, [0.75, 0.25]))
    k = int(np.ceil(span / min(span / (np.log2(n) + 1), 2 * iqr * n ** (-1 / 3))))
    assert len(got) == k and got["count"].sum() == n
    centres = (got["lower"] + got["upper"]) / 2
    assert np.allclose(got["kde"], n * (got["upper"] - got["lower"]) * kernel_density(errors, centres))
    one = histogram_density(spark.createDataFrame([(4.0,), (4.0,)], "e double"), "e", widen=0.5).collect()
    assert [tuple(r) for r in one] == [(1, 3.5, 4.5, 2, None)]


def test_errors_at_medians(spark, small_dir):
    rows = study.tuned_test_errors(spark, small_dir).toPandas()
    got = {r["feature"]: r for r in study.error_at_medians(spark, small_dir).collect()}
    assert sorted(got) == sorted(study.DIAGNOSED)
    for name, r in got.items():
        own = rows["residual"][rows[name] == np.median(rows[name])]
        assert np.isclose(r["median"], np.median(rows[name])) and r["n"] == len(own) and r["is_empty"] == (not len(own))
        if len(own):
            assert np.allclose([r["mean_error"], r["std_error"]], [own.mean(), own.std(ddof=0)])
        else:
            assert r["mean_error"] is None and r["std_error"] is None


def test_diagnosis_holds_every_number(spark, small_dir, errors):
    got = study.residual_diagnosis(spark, small_dir).toPandas()
    summary = got[got["section"] == "summary"].set_index("key")["value"]
    assert np.allclose([summary["Mean Error"], summary["Median Error"], summary["Standard Deviation of Errors"]],
                       [errors.mean(), np.median(errors), errors.std()])
    counts = {s: got[(got["section"] == s) & (got["item"] == "count")]["value"].sum() for s in ("histogram", "density")}
    assert counts == {"histogram": len(errors), "density": len(errors)}
    boxes = got[(got["section"] == "box") & (got["item"] == "n")].groupby("feature")["value"].agg(["sum", "size"])
    assert (boxes["sum"] == len(errors)).all() and (boxes["size"] <= study.BOX_BINS).all()
    assert set(got[got["section"] == "at_median"]["item"]) == {"median", "n", "mean_error", "std_error"}


def test_estimates_come_from_surveyed_shares_only(spark, small_dir):
    got = modeling.estimate_missing_poverty(spark, small_dir).toPandas()
    surveyed = spark.read.parquet(f"{small_dir}/poverty_index.parquet").withColumn("surveyed", modeling.parse_decimal("below_national_line"))
    prepared = modeling.prepare_merged(*[spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("gender_inequality", "income_inequality")],
                                       surveyed, keep=("surveyed",))
    rows = modeling.model_set_from(prepared, keep=("surveyed",)).toPandas()
    x = np.array(rows["features"].tolist())
    terms = np.column_stack([np.prod(x[:, m], axis=1) for d in (1, 2) for m in map(list, combinations_with_replacement(range(7), d))])
    known = rows["surveyed"].notna().to_numpy()
    mean, y = terms[known].mean(axis=0), rows["surveyed"][known]
    scale = np.linalg.norm(terms[known] - mean, axis=0)
    penalty = np.diag(np.sqrt(modeling.CHOSEN_ALPHA) / scale)
    w = np.linalg.lstsq(np.vstack([(terms[known] - mean) / scale, penalty]), np.append(y - y.mean(), np.zeros(len(scale))), rcond=None)[0]
    want = y.mean() + (terms[~known] - mean) / scale @ w
    assert len(got) == (~known).sum() and len(got)
    assert np.allclose(np.sort(got["estimate"]), np.sort(want), atol=1e-5)
    assert got["median_fill"].nunique() == 1


def test_forest_beats_the_mean(spark, small_dir):
    r = study.forest_baseline(spark, small_dir).first()
    assert r["n_test"] > 0 and r["r2"] > 0


def test_study_picks_the_best_candidate(spark, small_dir):
    got = study.model_study(spark, small_dir).toPandas()
    errors = got[got["section"] == "cv_rmse"].set_index("item")["value"]
    chosen = got[got["section"] == "chosen"].set_index("item")["value"]
    assert errors.idxmin() == f"degree={int(chosen['degree'])},alpha={chosen['alpha']}"
    assert got[(got["section"] == "test") & (got["item"] == "r2")]["value"].item() > 0


def test_reduced_table_keeps_every_area_and_the_raw_group(spark, small_dir):
    from tablemine.plans.preparation import prepared_dataset
    from tablemine.plans.selection import reduced_table
    got, prepared = reduced_table(spark, small_dir), prepared_dataset(spark, small_dir)
    same = ["area", "hdi_group"]
    assert got.count() and got.select(*same).exceptAll(prepared.select(*same)).count() == 0
    assert "below_national_line" in got.columns and not got.where(F.col("below_national_line").isNull()).count()
