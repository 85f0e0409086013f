"""End-to-end modelling jobs: non-linear baselines, the model study and the
diagnosis of the tuned model.

Each job is a function of ``(spark, data_dir)``.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine import session
from tablemine.operators import evaluate as ev
from tablemine.operators import regression as rg
from tablemine.operators import tuning as tn
from tablemine.operators.clean import cast_numeric, impute_median
from tablemine.operators.distribution import BOX_FIELDS, histogram_density
from tablemine.operators.features import f_scores, indicator_columns
from tablemine.operators.forest import fit_forest
from tablemine.operators.nonlinear import fit_mlp, fit_svr
from tablemine.operators.quantile import column_lower_medians
from tablemine.operators.split import assign_folds, train_test_split
from tablemine.plans.areas import area_key, merged_areas_of
from tablemine.plans.modeling import CHOSEN_ALPHA, MODEL_FEATURES, TEST_KEY, model_set
from tablemine.plans.preparation import prepared_dataset
from tablemine.plans.selection import CATEGORIES, DROPPED_INDICATORS, PREPARED_NUMERIC
from tablemine.session import cut_lineage
from tablemine.sources import tables as tb
from tablemine.sources.files import write_text_report

# The four predictors of the random-forest baseline.
FOREST_FEATURES = ["living_standards", "health_deprivation", "average_income_inequality", "gii"]


def _sub_features(ms: DataFrame, names) -> DataFrame:
    idx = [MODEL_FEATURES.index(n) for n in names]
    return ms.withColumn("features", F.array(*[F.col("features").getItem(i) for i in idx]))


def _split(ms: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = train_test_split(ms, "area")
    return s.where(~F.col("is_test")).drop("is_test"), s.where("is_test").drop("is_test")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, all features per split, no depth limit) on four model features;
    hold-out predictions."""
    train, test = _split(_sub_features(model_set(spark, data_dir), FOREST_FEATURES))
    model = fit_forest(train, "features", "label")
    return model.predict(test, "features").select("area", "label", "prediction")


def forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out mean squared error of the four-feature random forest."""
    scored = forest_predictions(spark, data_dir)
    m = ev.regression_metrics(scored)
    return m.select(F.lit("random_forest").alias("model"), F.col("n").alias("n_test"), "mse", "rmse", "r2")


def svr_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radial-kernel support-vector regression (C 1, epsilon 0.1, gamma 1/(p Var X)); hold-out predictions."""
    train, test = _split(model_set(spark, data_dir))
    model = fit_svr(train, "features", "label", len(MODEL_FEATURES))
    return model.predict(test.select("area", "label", "features"), "features").select("area", "label", "prediction")


def mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hidden layer of 100 ReLU units, up to 500 iterations; hold-out predictions."""
    train, test = _split(model_set(spark, data_dir))
    model = fit_mlp(train, "features", "label", len(MODEL_FEATURES))
    return model.predict(test.select("area", "label", "features"), "features").select("area", "label", "prediction")


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of least squares, kernel SVR and the neural network on one 80/20 split."""
    ms = model_set(spark, data_dir)
    train, test = _split(ms)
    p = len(MODEL_FEATURES)
    f = rg.compute_factors(train_test_split(ms, "area"), "features", p, 1, "label",
                           F.when(F.col("is_test"), F.lit(TEST_KEY)).otherwise(F.lit(0)))
    lin = rg.fit_ridge(f, [0], rg.degree_subset(f.terms, 1), 0.0)
    n_test = f.count([TEST_KEY])
    rows = [("linear", n_test, math.sqrt(rg.sse(f, [TEST_KEY], lin) / n_test) if n_test else None)]
    for name, model in (("svr", fit_svr(train, "features", "label", p)),
                        ("mlp", fit_mlp(train, "features", "label", p))):
        m = ev.regression_metrics(model.predict(test.select("label", "features"), "features")).first()
        rows.append((name, m["n"], m["rmse"]))
    return spark.createDataFrame(rows, "model string, n_test bigint, rmse double")


# ---------------------------------------------------------------- the model study

GRID_DEGREES = (1, 2, 3)
GRID_ALPHAS = (0.1, 1.0, 10.0)


def _long(section: str, rows) -> list[tuple]:
    return [(section, str(k), None if v is None else float(v)) for k, v in rows]


def model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce features on training rows, impute with training medians, tune polynomial ridge
    by five-fold CV, refit, score the test rows and summarise their residuals.

    Returns ``(section, item, value)`` rows: selection scores, CV errors per
    candidate, the winner, test metrics and the residual summary.
    """
    prepared = prepared_dataset(spark, data_dir)
    enc = cut_lineage(train_test_split(cast_numeric(prepared, tb.GENDER_TEXT).where(F.col(tb.TARGET).isNotNull()),
                                       "area"))
    enc, indicators = indicator_columns(enc, CATEGORIES)
    train = enc.where(~F.col("is_test"))
    candidates = PREPARED_NUMERIC + list(tb.GENDER_TEXT) + indicators
    scores = f_scores(train, candidates, tb.TARGET).collect()
    chosen = [r["feature"] for r in sorted(scores, key=lambda r: r["rank"])
              if r["rank"] <= 10 and r["feature"] not in DROPPED_INDICATORS]
    medians = column_lower_medians(train, chosen)
    filled = impute_median(enc, chosen, medians=medians)
    rows = assign_folds(filled.select("area", "is_test", F.array(*[F.col(c).cast("double") for c in chosen])
                                      .alias("features"), F.col(tb.TARGET).alias("label")), "area", 5)
    complete = F.lit(True)
    for i in range(len(chosen)):
        complete = complete & F.col("features").getItem(i).isNotNull()
    rows = rows.where(complete)
    key = F.when(F.col("is_test"), F.lit(TEST_KEY)).otherwise(F.col("fold"))
    f = rg.compute_factors(rows, "features", len(chosen), max(GRID_DEGREES), "label", key)
    grid = []
    for d in GRID_DEGREES:
        for a in GRID_ALPHAS:
            mses = tn.fold_mse(f, 5, d, a)
            grid.append((d, a, float(np.mean(mses)) if mses else float("inf")))
    best = min(grid, key=lambda g: (g[2], g[0], g[1]))
    subset = rg.degree_subset(f.terms, best[0])
    fit = rg.fit_ridge(f, list(range(5)), subset, best[1])
    test = rows.where("is_test").withColumn("prediction", rg.prediction_column("features", f.terms, fit, subset))
    metrics = ev.regression_metrics(test).first()
    summary = ev.residual_summary(ev.residuals(test)).first()
    out = (_long("selection", [(r["feature"], r["f_score"]) for r in scores if r["feature"] in chosen])
           + _long("cv_rmse", [(f"degree={d},alpha={a}", math.sqrt(m)) for d, a, m in grid])
           + _long("chosen", [("degree", best[0]), ("alpha", best[1])])
           + _long("test", [("n", metrics["n"]), ("mse", metrics["mse"]), ("rmse", metrics["rmse"]),
                            ("r2", metrics["r2"])])
           + _long("residuals", [("mean", summary["mean"]), ("median", summary["median"]),
                                 ("std", summary["std"])]))
    return spark.createDataFrame(out, "section string, item string, value double")


# ---------------------------------------------------------------- residual diagnosis

DIAGNOSED = ["gii", "sec_edu_female", "health_deprivation", "living_standards", "average_income_inequality"]


def tuned_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the chosen degree-2 ridge with their predictions, residuals and diagnosed features."""
    ms = model_set(spark, data_dir)
    split = train_test_split(ms, "area")
    f = rg.compute_factors(split, "features", len(MODEL_FEATURES), 2, "label",
                           F.when(F.col("is_test"), F.lit(TEST_KEY)).otherwise(F.lit(0)))
    subset = rg.degree_subset(f.terms, 2)
    fit = rg.fit_ridge(f, [0], subset, CHOSEN_ALPHA)
    test = split.where("is_test").withColumn("prediction", rg.prediction_column("features", f.terms, fit, subset))
    test = ev.residuals(test)
    return test.select("area", "label", "prediction", "residual",
                       *[F.col("features").getItem(MODEL_FEATURES.index(c)).alias(c) for c in DIAGNOSED])


def error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the chosen model's hold-out errors with automatic bins and a density curve."""
    return histogram_density(cut_lineage(tuned_test_errors(spark, data_dir)), "residual", widen=0.5)


def error_at_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the hold-out errors where each diagnosed feature has its median value."""
    at = ev.residual_at_median(cut_lineage(tuned_test_errors(spark, data_dir)), DIAGNOSED)
    return at.withColumn("is_empty", F.col("n") == 0)


# Ranges that a diagnosed feature is cut into for the error boxes.
BOX_BINS = 20


def _cells(df: DataFrame, section: str, feature, key, names) -> DataFrame:
    """``(section, feature, key, item, value)``: one row for each of the named numbers."""
    items = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in names])
    return df.select(F.lit(section).alias("section"), feature.cast("string").alias("feature"), key.cast("string").alias("key"), F.inline(items))


def residual_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model's hold-out errors as ``(section, feature, key, item, value)`` rows; also writes the text report.

    Sections: ``summary`` (key: the statistic), ``histogram`` (50 bins; key: the bin), ``density`` (automatic bins with
    a density curve), ``box`` (errors over ranges of each feature; key: the lower end) and ``at_median``.
    """
    errors = cut_lineage(tuned_test_errors(spark, data_dir))
    stats = ev.error_statistics(errors)
    write_text_report(stats, session.job_path(spark, "residual_diagnostics", data_dir) + "/report",
                      "Residual Error Report", mode="overwrite", order=ev.REPORT_ORDER)
    none = F.lit(None)
    parts = [
        _cells(stats, "summary", none, F.col("statistic"), ["value"]),
        _cells(ev.error_histogram(errors, "residual", 50), "histogram", none, F.col("bin"), ["lower", "upper", "count"]),
        _cells(histogram_density(errors, "residual", widen=0.5), "density", none, F.col("bin"), ["lower", "upper", "count", "kde"]),
        _cells(ev.errors_by_feature_value(errors, DIAGNOSED, bins=BOX_BINS), "box", F.col("feature"), F.col("value"), BOX_FIELDS),
        _cells(ev.residual_at_median(errors, DIAGNOSED), "at_median", F.col("feature"), none, ["median", "n", "mean_error", "std_error"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- which indicators the model needs

# Indicators of the merged tables that the chosen model leaves out.
ADDED_FEATURES = ["edu_ineq_2021", "hdi", "life_expectancy"]
# Two features that say much the same as others; the model is also tried without both.
DROPPED_TOGETHER = ["gii_rank", "below_1_25_per_day"]


def feature_sets() -> dict[str, list[str]]:
    """The sets of features to compare, by name: all seven, each one left out, two left out, and one more each."""
    def without(*left_out: str) -> list[str]:
        return [f for f in MODEL_FEATURES if f not in left_out]

    return {"study": MODEL_FEATURES, **{f"-{f}": without(f) for f in MODEL_FEATURES},
            "".join(f"-{f}" for f in DROPPED_TOGETHER): without(*DROPPED_TOGETHER), **{f"+{f}": [*MODEL_FEATURES, f] for f in ADDED_FEATURES}}


def compare_feature_sets(rows: DataFrame, features: list[str], sets: dict[str, list[str]], alpha: float) -> list[tuple]:
    """``(name, terms, test error, ratio to the first set's error)`` of a degree-2 ridge model for each set.

    ``rows`` has ``features`` in that order as an array, ``label`` and ``is_test``.  One pass factors all terms of all
    features; the model of a set uses the columns of its own terms.
    """
    f = rg.compute_factors(rows, "features", len(features), 2, "label", F.when(F.col("is_test"), F.lit(TEST_KEY)).otherwise(F.lit(0)))
    n_test, results, first = f.count([TEST_KEY]), [], None
    for name, chosen in sets.items():
        own = {features.index(c) for c in chosen}
        terms = [i for i, term in enumerate(f.terms) if own.issuperset(term)]
        # Without training or test rows there is no error to state.
        error = math.sqrt(rg.sse(f, [TEST_KEY], rg.fit_ridge(f, [0], terms, alpha)) / n_test) if n_test and f.count([0]) else None
        first = error if not results else first
        results.append((name, len(terms), error, error / first if first else None))
    return results


def feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the chosen poverty model without each feature and with indicators of other tables."""
    added = merged_areas_of(spark, data_dir).select("area_key", *ADDED_FEATURES)
    for c in ADDED_FEATURES:
        added = added.where(F.col(c).isNotNull() & ~F.isnan(c))
    rows = model_set(spark, data_dir).withColumn("area_key", area_key("area")).join(added, "area_key")
    rows = rows.select("area", F.concat("features", F.array(*ADDED_FEATURES)).alias("features"), "label")
    results = compare_feature_sets(train_test_split(rows, "area"), [*MODEL_FEATURES, *ADDED_FEATURES], feature_sets(), CHOSEN_ALPHA)
    return spark.createDataFrame(results, "feature_set string, n_terms int, test_rmse double, ratio double")
